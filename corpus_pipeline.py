"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output and preserves its columns; the last stage adds
``size``, ``shard`` and ``slot``. Null and empty texts are never flagged as toxic or contaminated,
and deduplication keeps one of each. An empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rowcast.llm.decontamination import Contamination
from rowcast.llm.near_duplicates import NearDuplicates
from rowcast.llm.queries.documents import (
    toxicity_model,
    build_training_mixture,
    build_training_shards,
)
from rowcast.llm.queries.tables import BENCHMARK, DOCUMENTS
from rowcast.llm.sharding import write_shards
from rowcast.llm.toxicity import drop_toxic
from rowcast.session import build_session
from rowcast.storage import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster."""
    return NearDuplicates(docs).deduplicated()


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return Contamination(docs, BENCHMARK.read(spark, sf_dir)).clean()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id."""
    return build_training_mixture(docs).mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a slot within it, balancing shards by byte size."""
    return build_training_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), options.tables), options.output)
