"""Queries that filter crawled pages by URL and extract their text."""

from pyspark.sql import DataFrame, SparkSession

from rowcast.frames import create_local_dataframe
from rowcast.llm.main_text import extract_main_text
from rowcast.llm.queries.tables import PAGES
from rowcast.llm.url_filter import RULES_SCHEMA, apply_url_rules

# Crawl filtering rules, as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the rules matching its URL and its aliases."""
    return apply_url_rules(
        PAGES.read(spark, data_dir),
        create_local_dataframe(spark, URL_RULES, RULES_SCHEMA),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(PAGES.read(spark, data_dir)).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_repeated_blocks",
        "n_marked_blocks",
    )
