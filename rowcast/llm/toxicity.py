"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams."""

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from rowcast.llm.columns import limit_arrow_batch_size, text_udf
from rowcast.llm.kernels.ftrl import Ftrl
from rowcast.llm.kernels.words import Sequences, Words, iter_text_chunks
from rowcast.operators.lookups import broadcast_if_small
from rowcast.storage import stored

THRESHOLD = 0.3


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps a text's words, stems and n-grams to feature indices.

    ``shapes`` defines the n-grams by word offset: (0, 1) is a bigram and (0, 2) a skip-gram. A stem
    is the first ``stem_bytes`` bytes of a word, which lets inflected forms share a feature. N-grams
    far outnumber words, so they hash into a separate index range and are down-weighted.
    """

    bits: int = 22
    shapes: tuple[tuple[int, ...], ...] = ((0, 1), (0, 2))
    stem_bytes: int = 5
    combination_value: float = 0.25

    @property
    def intercept(self) -> int:
        """Index of the intercept: the last feature, present in every text."""
        return 2 << self.bits

    def of(
        self, texts: pa.Array, among: np.ndarray | None = None
    ) -> tuple[Sequences, np.ndarray]:
        """Return each text's distinct feature indices and its word count.

        ``among`` is an optional boolean mask of features to keep; the intercept is always kept.
        """
        words = Words.of(texts)
        hashes = words.hashed()
        stems = replace(
            words, ends=np.minimum(words.ends, words.starts + self.stem_bytes)
        )
        feature_groups = [(0, hashes), (0, stems.hashed().grams([0]))]
        feature_groups += [
            (1 << self.bits, hashes.grams(shape)) for shape in self.shapes
        ]
        keys = [np.arange(len(texts)) << 32 | self.intercept]
        for offset, grams in feature_groups:
            indices = offset + (grams.values >> np.uint64(64 - self.bits)).view(
                np.int64
            )
            mask = slice(None) if among is None else among[indices]
            keys.append(grams.owners[mask] << 32 | indices[mask])
        sorted_keys = np.sort(np.concatenate(keys))
        distinct_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) > 0]
        bounds = np.searchsorted(distinct_keys, np.arange(len(texts) + 1) << 32)
        return Sequences(distinct_keys.astype(np.int32), bounds), hashes.lengths

    def values(self, indices: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
        """Return feature values divided by the fourth root of the word count.

        This keeps spurious matches from accumulating in long texts. The intercept is not scaled.
        """
        base_values = np.float32([1, self.combination_value, 1])[indices >> self.bits]
        scaled_values = base_values / np.float32(np.maximum(n_words, 1) ** 0.25)
        return np.where(indices == self.intercept, base_values, scaled_values)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of non-zero weights and their indices. The hash range bounds its size."""

    features: HashedNgrams
    coordinates: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null is treated as empty text."""
        features = self.features
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (self.coordinates, self.weights)
        )

        def predict_toxicity(texts: pa.Array) -> pa.Array:
            indices, weights = broadcast_model.value
            is_active = np.zeros(features.intercept + 1, bool)
            is_active[indices] = True
            text_features, n_words = features.of(texts, among=is_active)
            values = features.values(
                text_features.values, n_words[text_features.owners]
            )
            terms = values * weights[np.searchsorted(indices, text_features.values)]
            margins = np.add.reduceat(terms, text_features.bounds[:-1])
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        return text_udf(predict_toxicity, "double")(text)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 100_000,
    learner_bytes: int = 24 * 2**20,
    features: HashedNgrams = HashedNgrams(),
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labels are sampled by id hash. Their full texts are partitioned across
    learners, one per ``learner_bytes`` of text. The learners train in parallel and their sparse
    weights are averaged. The model does not depend on how the input is partitioned.

    Labels with a null id or value are ignored, and an id with conflicting labels counts as toxic.
    If there are no toxic examples, as with empty inputs, every score is 0.
    """
    limit_arrow_batch_size(documents.sparkSession)
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = documents.select("doc_id", "text").join(
        broadcast_if_small(stored(sampled_labels, "labels"), row_bytes=9), "doc_id"
    )
    n_bytes, any_toxic = examples.agg(
        F.sum(octet_length("text")), F.max("toxic")
    ).first()
    if not any_toxic:
        return ToxicityModel(
            features, np.array([features.intercept]), np.array([-np.inf])
        )
    n_learners = math.ceil((n_bytes or 1) / learner_bytes)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Stream the texts and keep their feature indices in one buffer that is freed all at once.
        buffer, rows = array("i"), []
        for chunk in iter_text_chunks(batches):
            text_features, n_words = features.of(chunk["text"])
            bounds = len(buffer) + text_features.bounds
            sort_keys = chunk["place"].to_pylist()
            targets = chunk["toxic"].to_pylist()
            rows += zip(sort_keys, targets, bounds, bounds[1:], n_words)
            buffer.frombytes(text_features.values.tobytes())
        _, targets, starts, ends, lengths = zip(*sorted(rows))

        def get_example(index: int) -> tuple[np.ndarray, np.ndarray]:
            feature_indices = np.frombuffer(buffer, np.int32)[
                starts[index] : ends[index]
            ]
            return feature_indices, features.values(feature_indices, lengths[index])

        indices, weights = learner.fit(
            get_example, np.array(targets), features.intercept + 1
        )
        # Include the intercept even if it is zero, because scoring looks it up for every text.
        indices = np.append(indices, features.intercept)
        weights = np.append(weights, 0.0)
        yield pa.record_batch({"coordinate": indices, "weight": weights})

    mean_weights = (
        examples.select("text", "toxic", xxhash64("doc_id", "text").alias("place"))
        .withColumn("learner", pmod("place", lit(n_learners)).cast("int"))
        .repartitionById(n_learners, "learner")
        .groupBy("learner")
        .applyInArrow(fit_partition, "coordinate bigint, weight double")
        .groupBy("coordinate")
        .agg((F.sum("weight") / n_learners).alias("weight"))
        .toArrow()
        .sort_by("coordinate")
    )
    return ToxicityModel(
        features,
        mean_weights["coordinate"].to_numpy(),
        mean_weights["weight"].to_numpy(),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, unchanged and with no shuffle."""
    return documents.filter(model.score("text") < threshold)
