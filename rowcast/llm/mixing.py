"""Mix sources to target weights by upsampling and downsampling documents with the DataFrame API.

``count_words_by_source`` computes source sizes, the caller or ``assign_cyclic_weights`` adds a
``weight``, and ``Mixture`` converts the weights to sampling rates. Sources remain in a distributed
DataFrame, so their number is unlimited. Null is treated as a separate source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    octet_length,
    regexp_count,
    struct,
    try_divide,
    zeroifnull,
)

from rowcast.functions.hashing import hash_fraction
from rowcast.functions.values import array_literal
from rowcast.operators.lookups import attach
from rowcast.operators.running import running_totals
from rowcast.storage import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("bigint")


def count_words_by_source(documents: DataFrame) -> DataFrame:
    """Return the total word count of each ``source`` as ``source_size``."""
    return documents.groupBy("source").agg(
        F.sum(word_count("text")).alias("source_size")
    )


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, with nulls last."""
    order_by = [asc_nulls_last("source")]
    ranked = running_totals(stored(sources, "sources"), [], order_by, {"place": lit(1)})
    weight = array_literal(list(weights), "array<double>")[
        (col("place") - 1) % len(weights)
    ]
    return ranked.select("source", "source_size", weight.alias("weight"))


class Mixture:
    """Sampling rates for ``sources``, which must have ``source``, ``source_size`` and ``weight``.

    ``budget`` times the total word count is allocated to the sources by weight. Each target is
    capped at ``max_rate`` times the source's size, and the excess is redistributed to the others.
    A document is emitted ``floor(rate)`` times, plus once more with probability equal to the
    fractional part of the rate.

    Sampling uses a hash of ``doc_id``, ``text`` and ``seed``, so it is deterministic across reruns
    and retries, rows with null ids are sampled by text, and duplicate rows get the same result.
    A source has a rate of 0 if it has no words, has no positive weight or is missing from
    ``sources``. Empty input yields empty output.
    """

    def __init__(
        self,
        sources: DataFrame,
        budget: float = 1.0,
        max_rate: float = 2.0,
        seed: int = 0,
    ):
        self._seed = seed
        weighted_sources = sources.selectExpr(
            "source",
            "source_size",
            "greatest(double(weight), 0) AS weight",
            f"if(weight > 0, {float(max_rate)}D * source_size, 0) AS cap",
        )
        weighted_sources = stored(weighted_sources, "weights")
        words_per_weight = _solve_words_per_weight(weighted_sources, budget)
        target = least("cap", col("weight") * words_per_weight).alias("target")
        self.targets = weighted_sources.select("source", "source_size", target)

    def plan(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` for each row."""
        size = word_count("row.text").alias("size")
        return self._drawn(documents).select(
            "row.doc_id", size, "source_size", "target", "copies"
        )

    def mixed(self, documents: DataFrame) -> DataFrame:
        """Return each row unchanged, repeated ``copies`` times according to the sampling plan."""
        repeats = explode(array_repeat(lit(True), col("copies")))
        return self._drawn(documents).select("row", repeats).select("row.*")

    def _drawn(self, documents: DataFrame) -> DataFrame:
        # Wrap the join key in a struct to make the join null-safe.
        join_key = struct(col("source").alias("source")).alias("key")
        n_sources, max_key_bytes = self.targets.agg(
            count("*"), F.max(octet_length("source"))
        ).first()
        with_targets = attach(
            documents.select(join_key, struct("*").alias("row")),
            self.targets.select(join_key, "source_size", "target"),
            ["key"],
            n_keys=n_sources,
            row_bytes=(max_key_bytes or 0) + 32,
        )
        rate = zeroifnull(try_divide("target", "source_size"))
        uniform_sample = hash_fraction("row.doc_id", "row.text", seed=self._seed)
        copies = floor(rate) + (uniform_sample < rate - floor(rate)).cast("int")
        return with_targets.withColumn("copies", copies.cast("int"))


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for ``x`` such that the targets ``least(cap, weight * x)`` sum to the word budget.

    This is water-filling: sources reach their caps in ascending order of ``cap / weight``. Each
    source yields a candidate by assuming that exactly the preceding sources are capped. No
    candidate exceeds the solution and one equals it, so the maximum is returned.
    """
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    order_by = [col("cap") / col("weight"), "source"]
    sum_cols = {"caps": col("cap"), "weights": col("weight")}
    cumulative = running_totals(sources.filter("weight > 0"), [], order_by, sum_cols)
    remaining_budget = word_budget - expr("caps - cap")
    return (
        cumulative.agg(
            F.max(remaining_budget / expr("weights_total - weights + weight"))
        ).first()[0]
        or 0.0
    )
