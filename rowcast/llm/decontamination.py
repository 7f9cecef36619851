"""Detect benchmark contamination in training documents using winnowing fingerprints.

A window is ``window_words`` consecutive words of a benchmark item, or all words of a shorter item.
Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased.

Both sides keep the minimum k-gram hash of every window, so each occurrence of a window shares a
fingerprint with its item. Each fingerprint includes a few context words. After the join, matches
are extended by comparing those words directly, so results are exact and no document is shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_set,
    count,
    expr,
    inline,
    reverse,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from rowcast.frames import unique_column_name
from rowcast.llm.columns import text_udf
from rowcast.llm.kernels.winnowing import winnow
from rowcast.llm.kernels.words import Words, to_list_array, concat_ranges
from rowcast.operators.lookups import broadcast_if_small, salted_join
from rowcast.storage import stored

FILTER_BITS_PER_FINGERPRINT = 4_096
MAX_FILTER_BITS = 2**27
FINGERPRINT_SCHEMA = (
    "struct<n_words: bigint, fingerprints: array<struct<fingerprint: bigint, window: bigint, "
    "position: bigint, before: array<binary>, onward: array<binary>>>>"
)

# Maps (window length, fingerprints, their texts' word counts) to a mask of fingerprints to keep.
FingerprintSelector = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Winnowing:
    """Winnowing settings: ``window_words`` defines a match; ``gram_words`` only affects cost."""

    window_words: int = 10
    gram_words: int = 6

    def fingerprinted(
        self, text: str, windows: Sequence[int], wanted: FingerprintSelector
    ) -> Column:
        """Return the word count and the fingerprints ``wanted`` selects for each window length."""

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            words = Words.of(texts)
            hashes = words.hashed()
            parts = []
            for window in windows:
                margin = max(0, window - self.gram_words)
                grams = hashes.grams(range(window - margin))
                selected = winnow(grams, margin + 1)
                text_ids, positions = grams.locate(selected)
                values = grams.values[selected].view(np.int64)
                part = np.stack(
                    np.broadcast_arrays(text_ids, values, window, positions, margin)
                )
                parts.append(part[:, wanted(window, values, hashes.lengths[text_ids])])
            combined = np.hstack(parts)
            text_ids, values, lengths, positions, margins = combined[
                :, np.argsort(combined[0])
            ]
            starts = hashes.bounds[text_ids] + positions
            n_left = np.minimum(margins, positions)
            n_right = np.minimum(lengths, hashes.lengths[text_ids] - positions)
            fingerprints = _to_struct_array(
                fingerprint=values,
                window=lengths,
                position=positions,
                before=to_list_array(
                    words.spelled(concat_ranges(starts - n_left, n_left)), n_left
                ),
                onward=to_list_array(
                    words.spelled(concat_ranges(starts, n_right)), n_right
                ),
            )
            per_text = to_list_array(
                fingerprints, np.bincount(text_ids, minlength=len(texts))
            )
            return _to_struct_array(n_words=hashes.lengths, fingerprints=per_text)

        return text_udf(compute_fingerprints, FINGERPRINT_SCHEMA)(text)


class Contamination:
    """Find windows of ``items`` (``item_id``, ``text``) in ``documents`` (``doc_id``, ``text``).

    Null text has no words, and an item without words has no windows. Rows are keyed by both id and
    text, so ids may be null or duplicated and every row gets its own result. Items that share an id
    count as one. An item with a null id contributes matched words but is omitted from ``item_ids``.
    If either table is empty, there are no matches.
    """

    def __init__(
        self, documents: DataFrame, items: DataFrame, winnowing: Winnowing = Winnowing()
    ):
        self._documents = documents
        index = _build_fingerprint_index(items, winnowing)
        n_fingerprints, windows = index.agg(count("*"), collect_set("window")).first()
        fingerprints = winnowing.fingerprinted(
            "text",
            windows or [winnowing.window_words],
            _build_bitmap_filter(index, n_fingerprints),
        )
        fingerprints_df = documents.select(
            _row_key().alias("key"), fingerprints.alias("found")
        )
        self._rows = stored(fingerprints_df.select("key", "found.*"), "fingerprints")
        probe_df = self._rows.select("key", inline("fingerprints"))
        n_left = _common_prefix_length(reverse("before"), reverse("item_before"))
        n_right = _common_prefix_length(col("onward"), col("item_onward"))
        self._hits = (
            salted_join(probe_df, index, ["fingerprint", "window"])
            .withColumn("first_word", col("position") - n_left)
            .withColumn("end_word", col("position") + n_right)
            .filter("end_word - first_word >= window")
        )

    def spans(self) -> DataFrame:
        """Return the matched spans ``[first_word, end_word)`` per ``doc_id`` and ``item_id``.

        Spans may overlap; together they cover every occurrence of every window.
        """
        return self._hits.select(
            "key.doc_id", "item_id", "first_word", "end_word"
        ).distinct()

    def report(self) -> DataFrame:
        """Summarize contamination for each document row.

        Returns ``doc_id``, ``n_words``, ``n_hit`` (matched word count) and sorted ``item_ids``.
        """
        n_covered = expr("""aggregate(
                sort_array(collect_set(struct(first_word, end_word))),
                struct(0L AS n, 0L AS reach),
                (seen, span) -> struct(
                    seen.n + greatest(0, span.end_word - greatest(span.first_word, seen.reach))
                        AS n,
                    greatest(seen.reach, span.end_word) AS reach),
                seen -> seen.n)""")
        stats = self._hits.groupBy("key").agg(
            n_covered.alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        return salted_join(
            self._rows.select("key", "n_words"), stats, ["key"], "left"
        ).selectExpr(
            "key.doc_id",
            "n_words",
            "nvl(n_hit, 0) AS n_hit",
            "nvl(item_ids, array()) AS item_ids",
        )

    def clean(self) -> DataFrame:
        """Return the documents that contain no benchmark window, unchanged."""
        key = unique_column_name("key", self._documents)
        matched_keys = stored(
            self._hits.select(col("key").alias(key)).distinct(), "contaminated"
        )
        keyed_df = self._documents.withColumn(key, _row_key())
        return keyed_df.join(
            broadcast_if_small(matched_keys, row_bytes=32), key, "anti"
        ).drop(key)


def _build_fingerprint_index(items: DataFrame, winnowing: Winnowing) -> DataFrame:
    def is_item_window(window: int, _: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return np.minimum(n_words, winnowing.window_words) == window

    winnowed = winnowing.fingerprinted(
        "text", range(1, winnowing.window_words + 1), is_item_window
    )
    index = items.select("item_id", inline(winnowed["fingerprints"])).selectExpr(
        "fingerprint",
        "window",
        "item_id",
        "before AS item_before",
        "onward AS item_onward",
    )
    return stored(index.distinct(), "benchmark")


def _build_bitmap_filter(index: DataFrame, n_fingerprints: int) -> FingerprintSelector:
    """Build a bitmap filter over the index with no false negatives and few false positives.

    The bitmap size is capped. A larger benchmark only sends more false positives to the join.
    """
    n_bits = min(
        MAX_FILTER_BITS, FILTER_BITS_PER_FINGERPRINT << n_fingerprints.bit_length()
    )
    cells = (
        index.selectExpr(f"int(fingerprint & {n_bits - 1}) AS bit")
        .groupBy(expr("bit DIV 64 AS cell"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    broadcast_bitmap = index.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(_: int, fingerprints: np.ndarray, __: np.ndarray) -> np.ndarray:
        bit_indices = fingerprints & (n_bits - 1)
        return broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1

    return might_contain


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _common_prefix_length(words: Column, other: Column) -> Column:
    """Return the length of the longest common prefix of two word arrays."""
    matches = zip_with(
        words, other, lambda word, other_word: word.eqNullSafe(other_word)
    )
    return array_position(array_append(matches, False), False) - 1


def _to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
