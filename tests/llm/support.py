"""Synthetic test data and pure-Python reference implementations of the operators."""

import random
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowcast.frames import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
PYTHON_OPERATOR_PATTERN = r"EvalPython|InPandas|InArrow|ExistingRDD"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key size score group bucket text_id words seed position chains host path rule part block "
    "target copies weight toxic piece rank count a.b"
).split()


class TextGenerator:
    """Generates random text from a synthetic vocabulary over ``alphabet``."""

    def __init__(self, seed: int = 0, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(self.random.choices(alphabet, k=self.random.randint(2, 11)))
            for _ in range(3_000)
        ]

    def words(self, n: int) -> list[str]:
        return self.random.choices(self.vocabulary, k=n)

    def text(self, n: int) -> str:
        return " ".join(self.words(n))

    def edited(self, text: str, n_edits: int) -> str:
        """Return ``text`` with ``n_edits`` random word substitutions, insertions or deletions."""
        words = text.split()
        for _ in range(n_edits):
            index = self.random.randrange(len(words))
            n_removed, n_added = self.random.choice([(1, 1), (0, 1), (1, 0)])
            words[index : index + n_removed] = self.words(n_added)
        return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_local_dataframe(spark, enumerate(texts), schema)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def lcs_length(left: Sequence, right: Sequence) -> int:
    """Return the longest common subsequence length, computing the full DP table with bit vectors."""
    match_masks = defaultdict(int)
    for index, element in enumerate(left):
        match_masks[element] |= 1 << index
    row = full_mask = (1 << len(left)) - 1
    for element in right:
        matches = row & match_masks[element]
        row = ((row + matches) | (row - matches)) & full_mask
    return len(left) - row.bit_count()


def find_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
