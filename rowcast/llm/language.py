"""Language identification using one unigram model per language over a fixed subword vocabulary.

A text's likelihood is marginalised over all segmentations instead of relying on one tokenisation.
Tokens never cross word boundaries, so the likelihood factorises over words and each distinct word
in a batch is scored only once. A word is a lower-cased run of letters with a leading space. Runs
that exceed the lattice's length limit, as in scripts without spaces, are split into several words.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, make_valid_utf8

from rowcast.functions.values import array_literal
from rowcast.llm.columns import ARROW_BATCH_BYTES, limit_arrow_batch_size, text_udf
from rowcast.llm.kernels.lattice import MAX_BYTES, Lattice, Trie, build_trie
from rowcast.llm.kernels.words import (
    LETTERS,
    Sequences,
    Words,
    lengths_to_offsets,
    with_chunking,
    flatten_bytes,
    to_list_array,
    concat_ranges,
    iter_text_chunks,
)
from rowcast.storage import stored

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
LATTICE_BYTES = 2**18
# Smoothing: add a pseudo-count to every token, then interpolate with the uniform distribution.
PSEUDO_COUNT = 0.01
UNIFORM_SMOOTHING_WEIGHT = 1e-3


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read the tokens from a tiktoken rank file, located in ``$TOKENIZER_DIR`` by default."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    return [
        base64.b64decode(line.partition(b" ")[0])
        for line in file.read_bytes().splitlines()
    ]


@dataclass(frozen=True)
class LanguageModel:
    """A unigram model with one prior and one row of token ``probabilities`` per language."""

    trie: Trie
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely ``language`` and its posterior ``score``.

        Ties resolve to the first language in code point order. Returns ``und`` with a score of 0
        if the text is null or contains no letters, or if the model has no languages.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        model_bc = SparkSession.active().sparkContext.broadcast(
            (self.trie, self.probabilities)
        )
        log_priors = np.log(self.priors)

        def predict_batch(texts: pa.Array) -> pa.Array:
            has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            is_scorable = has_letter.to_numpy(zero_copy_only=False) & (
                len(log_priors) > 0
            )
            best_idx = np.full(len(texts), len(log_priors))
            score = np.zeros(len(texts))
            if is_scorable.any():
                log_joint = (_log_likelihoods(texts, *model_bc.value) + log_priors)[
                    is_scorable
                ]
                best_idx[is_scorable] = log_joint.argmax(axis=1)
                score[is_scorable] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            return pa.record_batch(
                {"language": labels.take(best_idx), "score": score}
            ).to_struct_array()

        schema = "struct<language: string, score: double>"
        return text_udf(predict_batch, schema, ARROW_BATCH_BYTES)(make_valid_utf8(text))


def fit_language_model(
    documents: DataFrame, vocabulary: Sequence[bytes], iterations: int = 3
) -> LanguageModel:
    """Fit a model on the full ``text`` of rows with a non-null ``lang``, ignoring other columns.

    Words are counted per language in a single scan. Expectation maximisation then runs over those
    counts on the cluster, and only token counts are collected to the driver. All single bytes are
    added to the vocabulary so that any text can be segmented. Null texts and texts without words
    are ignored, duplicate rows count every time, and empty input yields a model with no languages.
    """
    limit_arrow_batch_size(documents.sparkSession)
    tokens = sorted({*vocabulary, *(bytes([byte]) for byte in range(256))} - {b""})
    word_counts = (
        documents.selectExpr("string(lang) AS lang", "make_valid_utf8(text) AS text")
        .dropna()
        .mapInArrow(_count_words, "lang string, word binary, count bigint")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    word_counts = stored(word_counts, "words")
    totals = dict(sorted(word_counts.groupBy("lang").sum("count").collect()))
    priors = np.array(list(totals.values())) / max(sum(totals.values()), 1)
    uniform_probs = np.full((len(totals), len(tokens)), 1 / len(tokens), np.float32)
    model = LanguageModel(build_trie(tokens), list(totals), priors, uniform_probs)
    for _ in range(iterations if totals else 0):
        counts = _expected_counts(word_counts, model) + PSEUDO_COUNT
        weighted_probs = (
            (1 - UNIFORM_SMOOTHING_WEIGHT) * counts / counts.sum(axis=1, keepdims=True)
        )
        model = replace(
            model,
            probabilities=np.float32(
                weighted_probs + UNIFORM_SMOOTHING_WEIGHT * uniform_probs
            ),
        )
    return model


def _words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, breaking up any that exceed the lattice's length limit."""
    words = Words.of(pc.utf8_lower(texts), LETTERS)
    max_word_bytes = MAX_BYTES - 1
    n_parts = -((words.starts - words.ends) // max_word_bytes)
    starts = np.repeat(words.starts, n_parts) + max_word_bytes * concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    ends = np.minimum(np.repeat(words.ends, n_parts), starts + max_word_bytes)
    parts = replace(
        words,
        starts=starts,
        ends=ends,
        bounds=lengths_to_offsets(n_parts)[words.bounds],
    )
    return to_list_array(parts.spelled(), np.diff(parts.bounds))


def _build_lattice(words: pa.Array, trie: Trie) -> Lattice:
    return Lattice(
        Sequences(*flatten_bytes(pc.binary_join_element_wise(b"", words, b" "))), trie
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_chunks(batches, chunk_bytes=ARROW_BATCH_BYTES):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            words, counts = (
                with_chunking(_words)(texts).flatten().value_counts().flatten()
            )
            languages = pa.repeat(language, len(words))
            yield pa.record_batch({"lang": languages, "word": words, "count": counts})


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    model_bc = word_counts.sparkSession.sparkContext.broadcast(
        (model.trie, model.probabilities)
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, probabilities = model_bc.value
        counts = np.zeros(probabilities.shape)
        for batch in iter_text_chunks(batches, "word", LATTICE_BYTES):
            for lang_idx in batch["row"].unique().to_pylist():
                lang_batch = batch.filter(pc.equal(batch["row"], lang_idx))
                lattice = _build_lattice(lang_batch["word"], trie)
                counts[lang_idx] += lattice.expected_counts(
                    probabilities[lang_idx], lang_batch["count"].to_numpy()
                )
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_idx, "count": counts.ravel()[nonzero_idx]}
        )

    lang_idx = (
        array_position(array_literal(model.languages, "array<string>"), col("lang")) - 1
    )
    totals = (
        word_counts.select(lang_idx.alias("row"), "word", "count")
        .mapInArrow(run_e_step, "cell bigint, count double")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(model.probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _log_likelihoods(
    texts: pa.Array, trie: Trie, probabilities: np.ndarray
) -> np.ndarray:
    """Return a log-likelihood matrix with one row per text and one column per language."""
    words = with_chunking(_words)(texts)
    encoded = words.flatten().dictionary_encode()
    text_indices = words.value_parent_indices().to_numpy()
    scores = [np.zeros((len(probabilities), 0), np.float32)]
    distinct_words = pa.record_batch({"word": encoded.dictionary})
    for chunk in iter_text_chunks([distinct_words], "word", LATTICE_BYTES):
        lattice = _build_lattice(chunk["word"], trie)
        scores.append(
            np.float32([lattice.log_likelihoods(row) for row in probabilities])
        )
    word_indices = encoded.indices.to_numpy()
    per_language = [
        np.bincount(text_indices, row[word_indices], len(texts))
        for row in np.hstack(scores)
    ]
    return np.transpose(per_language)
