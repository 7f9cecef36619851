"""Queries that score, deduplicate, mix and shard documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    crc32,
    length,
    lit,
    log1p,
    octet_length,
    regexp_count,
    try_divide,
    zeroifnull,
)

from rowcast.llm import mixing, toxicity
from rowcast.llm.decontamination import Contamination
from rowcast.llm.language import fit_language_model, read_vocabulary
from rowcast.llm.near_duplicates import NearDuplicates
from rowcast.llm.passages import remove_repeated_passages
from rowcast.llm.queries.tables import BENCHMARK, DOCUMENTS, LABELS
from rowcast.llm.sharding import assign_kd_shards

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels outside the holdout set."""
    train_labels = LABELS.read(spark, data_dir).filter(~_is_toxicity_holdout())
    return toxicity.fit_toxicity_model(DOCUMENTS.read(spark, data_dir), train_labels)


def build_training_mixture(documents: DataFrame) -> mixing.Mixture:
    """Build a mixture targeting 1.5x the corpus word count, using each document at most twice."""
    sources = mixing.assign_cyclic_weights(
        mixing.count_words_by_source(documents), SOURCE_WEIGHTS
    )
    return mixing.Mixture(sources, MIX_BUDGET, MAX_REPEATS)


def build_training_shards(documents: DataFrame) -> DataFrame:
    """Shard documents by length, mean line length and bytes per character (a proxy for script).

    All three are derived from the text, so identical texts map to the same point in the k-d tree.
    """
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    n_lines = regexp_count("text", lit("\n")) + 1
    return assign_kd_shards(
        documents,
        [log1p(n_bytes), log1p(n_bytes / n_lines), try_divide(n_bytes, length("text"))],
        size=n_bytes + RECORD_OVERHEAD_BYTES,
        identity=col("doc_id"),
        group=col("text"),
        n_shards=N_SHARDS,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the ids from training."""
    score = toxicity_model(spark, data_dir).score("text")
    return (
        DOCUMENTS.read(spark, data_dir)
        .select(
            "doc_id", _is_toxicity_holdout().alias("held_out"), score.alias("score")
        )
        .withColumn("predicted", (col("score") >= toxicity.THRESHOLD).cast("int"))
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its cluster of exact and near duplicates."""
    return NearDuplicates(DOCUMENTS.read(spark, data_dir)).classes()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards of roughly equal byte size."""
    documents = DOCUMENTS.read(spark, data_dir)
    checksum = _crc32("text").alias("text_crc32")
    sharded = build_training_shards(documents.select("doc_id", "text", checksum))
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mixture."""
    documents = DOCUMENTS.read(spark, data_dir)
    plan = build_training_mixture(documents).plan(documents)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and remove each document's passages that also appear in an earlier document."""
    deduplicated = remove_repeated_passages(DOCUMENTS.read(spark, data_dir))
    return deduplicated.withColumn(
        "source_doc_ids", array_distinct("passages.source_id")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the ids from training."""
    documents = DOCUMENTS.read(spark, data_dir).withColumn(
        "held_out", _in_fold(1, n_folds=3)
    )
    model = fit_language_model(documents.filter("NOT held_out"), read_vocabulary())
    return documents.withColumn("best", model.predict("text")).selectExpr(
        "doc_id", "held_out", "best.language AS lang_pred", "best.score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a word 10-gram from a benchmark item."""
    contamination = Contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination.report().selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _crc32(col_name: str) -> Column:
    return crc32(col(col_name).cast("string").cast("binary"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(doc_id) % n_folds`` equals ``fold``; false for a null id."""
    return (_crc32("doc_id") % n_folds).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _in_fold(2, n_folds=4)
