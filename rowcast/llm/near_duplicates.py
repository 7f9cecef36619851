"""Group near-duplicate documents using Order MinHash and banded alignment.

Each text is represented as a sequence of word shingles, with punctuation removed and ASCII letters
lower-cased. If the best alignment of two texts matches m shingles, their similarity is
``m / (n1 + n2 - m)``, or one minus the fraction of insertions and deletions. This equals the
Jaccard similarity when the shared shingles are in the same order, and is lower when passages have
been reordered. Groups are the connected components of the graph of similar pairs.

No step compares all pairs within a bucket, and no size cap is applied:

1. Deduplicate identical texts, compute their sketches, and bucket the texts by sketch.
2. Align every bucket member with the bucket's most central member, which resolves dense groups.
3. For buckets that still span several groups, apply an exact prefix filter on the rarest shingles
   to find the remaining candidate pairs across groups. Prune most of them with an exact bound on
   their differences, computed from per-text bitmaps, and verify the rest by alignment.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    min_by,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from rowcast.llm.columns import pack_word_hashes, text_udf
from rowcast.llm.components import connected_components
from rowcast.llm.kernels import order_minhash
from rowcast.llm.kernels.alignment import has_common_subsequence
from rowcast.llm.kernels.words import Sequences, Words, to_list_array
from rowcast.operators.lookups import HotKeys, broadcast_if_small, salted_join
from rowcast.storage import stored

# Prevents floating-point rounding from dropping pairs that are exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6
BITMAP_LONGS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    With the defaults, the false negative rate for a pair at the threshold is about four in a
    million. It rises to one in two hundred for texts with fewer than ten words.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_sketches: int = 24
    n_minima: int = 4

    def shingles(self, words: Sequences) -> Sequences:
        return words.padded(self.shingle_words).grams(range(self.shingle_words))

    def sketches(self, text: str) -> Column:
        """Return the text's LSH bucket keys, or an empty array if it has no words."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            words = Words.of(texts).hashed().narrowed()
            signatures = order_minhash.sketches(
                self.shingles(words), self.n_sketches, self.n_minima
            )
            has_words = words.lengths > 0
            return to_list_array(
                signatures[has_words].ravel(), has_words * self.n_sketches
            )

        return text_udf(compute_sketches, "array<bigint>")(text)

    def labelled_shingles(self, words_col: str) -> Column:
        def hash_shingles(packed: pa.Array) -> pa.Array:
            hashes = order_minhash.hash_with_occurrence_index(
                self.shingles(Sequences.unpack(packed))
            )
            return to_list_array(hashes.values.view(np.int64), hashes.lengths)

        return text_udf(hash_shingles, "array<bigint>")(words_col)

    def bitmap(self, words_col: str) -> Column:
        """Build a bitmap by toggling one bit per shingle.

        The Hamming distance between two bitmaps is a lower bound on the number of shingles in
        which their texts differ.
        """

        def build_bitmaps(packed: pa.Array) -> pa.Array:
            shingles = order_minhash.hash_with_occurrence_index(
                self.shingles(Sequences.unpack(packed))
            )
            long_indices, bit_offsets = np.divmod(
                shingles.values % (64 * BITMAP_LONGS), 64
            )
            bitmaps = np.zeros((len(packed), BITMAP_LONGS), np.uint64)
            np.bitwise_xor.at(
                bitmaps, (shingles.owners, long_indices), 1 << bit_offsets
            )
            return to_list_array(
                bitmaps.view(np.int64).ravel(), np.full(len(packed), BITMAP_LONGS)
            )

        return text_udf(build_bitmaps, "array<bigint>")(words_col)

    def bitmaps_allow(self) -> Column:
        """Return a predicate that is false when a pair's bitmap Hamming distance rules it out.

        Requires the ``bitmap``, ``length``, ``other_bitmap`` and ``other_length`` columns.
        """
        hamming_terms = [
            f"bit_count(bitmap[{n}] ^ other_bitmap[{n}])" for n in range(BITMAP_LONGS)
        ]
        max_distance = (
            expr("length + other_length") * (1 - self.threshold) / (1 + self.threshold)
        )
        return (
            zeroifnull(expr(" + ".join(hamming_terms)))
            <= max_distance + ROUNDING_TOLERANCE
        )

    def holds(self, words_col: str, other_words_col: str) -> Column:
        def verify_pairs(packed: pa.Array, other_packed: pa.Array) -> pa.Array:
            left, right = map(
                self.shingles, map(Sequences.unpack, (packed, other_packed))
            )
            min_matches = (
                (left.lengths + right.lengths) * self.threshold / (1 + self.threshold)
            )
            return pa.array(
                has_common_subsequence(
                    left[index], right[index], math.ceil(n_matches - ROUNDING_TOLERANCE)
                )
                for index, n_matches in enumerate(min_matches)
            )

        return text_udf(verify_pairs, "boolean")(words_col, other_words_col)


class NearDuplicates:
    """Near-duplicate groups in ``documents``, which must have ``doc_id`` and ``text``.

    A text shorter than the shingle size is treated as one shingle. Texts without words, including
    nulls, are grouped only with identical texts. Rows are keyed by a 64-bit hash of their text, so
    ids may be null or duplicated. Other columns are ignored, and empty input yields no groups.
    """

    def __init__(
        self, documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
    ):
        self._documents = documents
        self._similarity = config
        buckets = config.sketches("text").alias("buckets")
        self._rows = stored(documents.select("doc_id", _text_id(), buckets), "sketches")
        members, hot_buckets = self._bucket_members()
        self._words = self._words_of(members)
        groups = connected_components(
            self._similar(_pair_with_bucket_hubs(members, hot_buckets))
        )
        unresolved = _find_unresolved_texts(members, hot_buckets, groups)
        cross_group_edges = stored(
            self._similar(self._pairs_across_groups(unresolved)), "links"
        )
        self._groups = (
            groups
            if cross_group_edges.isEmpty()
            else connected_components(groups.union(cross_group_edges))
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (its group's minimum id) and ``class_size``."""
        with_classes = salted_join(
            self._rows.drop("buckets"), self._verdicts(), ["text_id"]
        )
        return with_classes.select("doc_id", "class_id", "class_size")

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id in each group, unchanged. Null ids sort last."""
        canonical_row = min_by("row", struct(isnull("row.doc_id"), "row.doc_id"))
        distinct_texts = (
            self._documents.select(_text_id(), struct("*").alias("row"))
            .groupBy("text_id")
            .agg(canonical_row.alias("row"))
        )
        duplicates = self._verdicts().filter("NOT stays")
        return distinct_texts.join(duplicates, "text_id", "anti").select("row.*")

    def _verdicts(self) -> DataFrame:
        """Return each text's ``class_id``, ``class_size`` and whether it is retained (``stays``)."""
        texts = self._rows.groupBy("text_id").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n_rows")
        )
        texts = stored(_with_group(texts, self._groups), "texts")
        canonical = F.min(struct(isnull("doc_id"), "doc_id", "text_id")).alias("first")
        groups = texts.groupBy("group").agg(
            canonical, F.sum("n_rows").alias("class_size")
        )
        return salted_join(texts, groups, ["group"]).selectExpr(
            "text_id",
            "first.doc_id AS class_id",
            "class_size",
            "text_id = first.text_id AS stays",
        )

    def _bucket_members(self) -> tuple[DataFrame, HotKeys]:
        """Return ``bucket``, ``text_id`` and ``size`` for multi-text buckets, plus the hot keys."""
        texts = self._rows.drop("doc_id").dropDuplicates(["text_id"])
        entries = texts.select("text_id", explode("buckets").alias("bucket"))
        bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("size"))
        shared_buckets = stored(bucket_sizes.filter("size > 1"), "buckets")
        hot_buckets = HotKeys(shared_buckets, ["bucket"], "size")
        return (
            stored(hot_buckets.join(entries, shared_buckets, ["bucket"]), "members"),
            hot_buckets,
        )

    def _words_of(self, members: DataFrame) -> DataFrame:
        """Return the packed word hashes of the texts that share a bucket with another text."""
        candidate_ids = stored(members.select("text_id").distinct(), "candidates")
        texts = (
            self._documents.select(_text_id(), "text")
            .dropDuplicates(["text_id"])
            .join(broadcast_if_small(candidate_ids, row_bytes=8), "text_id", "semi")
        )
        return stored(
            texts.select("text_id", pack_word_hashes("text").alias("words")), "words"
        )

    def _similar(self, pairs: DataFrame) -> DataFrame:
        """Return the (``text_id``, ``other_id``) pairs whose alignment meets the threshold."""
        pairs = stored(pairs.select("text_id", "other_id").distinct(), "pairs")
        hot_ids = HotKeys.of(
            pairs.selectExpr("explode(array(text_id, other_id)) AS end"), ["end"]
        )
        pairs = hot_ids.join(pairs, self._words, ["text_id"])
        pairs = hot_ids.join(
            pairs, self._words.toDF("other_id", "other_words"), ["other_id"]
        )
        is_similar = self._similarity.holds("words", "other_words")
        return pairs.filter(is_similar).select("text_id", "other_id")

    def _pairs_across_groups(self, texts: DataFrame) -> DataFrame:
        """Generate all candidate pairs of texts that belong to different groups.

        Each text is joined first to a summary of every other group that shares one of its rare
        shingles, and only then to the group's members. This avoids a self-join within large groups.
        """
        probes = self._rare_shingles(texts)
        hot_shingles = HotKeys.of(probes, ["shingle"])
        summary_cols = ["other_length", "other_reach", "other_bitmap"]
        # Index the shorter side of each pair, which must be able to match a text of equal length.
        index = probes.filter("reach >= length").toDF(
            "shingle", "other_id", "other_group", *summary_cols
        )
        summaries = index.groupBy("shingle", "other_group").agg(
            expr("min(other_length) AS other_length"),
            expr("max(other_reach) AS other_reach"),
            expr("if(count(*) = 1, first(other_bitmap), NULL) AS other_bitmap"),
        )
        is_candidate = expr(
            "other_length <= least(length, reach) AND length <= other_reach"
        )
        is_candidate &= (
            col("group") != col("other_group")
        ) & self._similarity.bitmaps_allow()
        group_matches = stored(
            hot_shingles.join(probes, summaries, ["shingle"])
            .filter(is_candidate)
            .drop(*summary_cols),
            "meetings",
        )
        return salted_join(group_matches, index, ["shingle", "other_group"]).filter(
            is_candidate
        )

    def _rare_shingles(self, texts: DataFrame) -> DataFrame:
        """Return each text's prefix: shingles that could be the rarest shared with a similar text.

        If a shingle is the rarest shared one, only it and more frequent shingles can match.
        ``reach`` is the maximum length of the other text at which that many matches still meet
        the threshold.
        """
        threshold = self._similarity.threshold
        shingles = self._similarity.labelled_shingles("words").alias("shingles")
        bitmap = self._similarity.bitmap("words")
        texts = stored(
            self._words.join(texts, "text_id").withColumn("bitmap", bitmap), "unsettled"
        )
        entries = (
            texts.select("text_id", "group", shingles)
            .selectExpr("text_id", "group", "size(shingles) AS length", "shingles")
            .selectExpr(
                "text_id", "group", "length", "explode_outer(shingles) AS shingle"
            )
        )
        shared_shingles = stored(
            entries.groupBy("shingle").count().filter("count > 1"), "shingles"
        )
        frequency_window = Window.partitionBy("text_id").orderBy(
            desc("count"), "shingle"
        )
        n_matches = row_number().over(frequency_window)
        max_other_length = (
            n_matches * (1 + 1 / threshold) - col("length") + ROUNDING_TOLERANCE
        )
        prefix_shingles = (
            HotKeys(shared_shingles, ["shingle"])
            .join(entries, shared_shingles, ["shingle"])
            .select(
                "shingle", "text_id", "group", "length", max_other_length.alias("reach")
            )
            .filter(col("reach") >= threshold * col("length"))
        )
        with_bitmaps = prefix_shingles.join(
            texts.select("text_id", "bitmap"), "text_id"
        )
        return stored(with_bitmaps.select(*prefix_shingles.columns, "bitmap"), "probes")


def _text_id() -> Column:
    return xxhash64("text").alias("text_id")


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    joined = rows.join(groups.toDF("text_id", "group"), "text_id", "left")
    return joined.withColumn("group", coalesce("group", "text_id"))


def _pair_with_bucket_hubs(members: DataFrame, hot_buckets: HotKeys) -> DataFrame:
    """Pair each bucket's members with its hub, the member with the most sketch collisions overall."""
    centrality = F.sum(col("size") - 1).over(Window.partitionBy("text_id"))
    hubs = (
        members.withColumn("centrality", centrality)
        .groupBy("bucket")
        .agg(F.max(struct("centrality", "text_id"))["text_id"].alias("other_id"))
    )
    pairs = hot_buckets.join(members, hubs, ["bucket"])
    return pairs.filter("text_id != other_id")


def _find_unresolved_texts(
    members: DataFrame, hot_buckets: HotKeys, groups: DataFrame
) -> DataFrame:
    """Return ``text_id`` and ``group`` for texts in buckets with unverified cross-group pairs."""
    with_groups = _with_group(members.filter("size > 2"), groups)
    bucket_flags = with_groups.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("is_mixed")
    )
    unresolved = hot_buckets.join(
        with_groups, bucket_flags.filter("is_mixed"), ["bucket"], "semi"
    )
    return unresolved.select("text_id", "group").distinct()
