"""Smoke test for the example in the ``rowcast.llm`` README."""

import re
from importlib.resources import files

from rowcast.llm.queries.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES


def test_readme_example_runs(spark, corpus_dir, tmp_path):
    readme = (files("rowcast.llm") / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    tables = (BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES)
    dataframes = {table.name: table.read(spark, corpus_dir) for table in tables}
    exec(example, {**dataframes, "spark": spark, "output": str(tmp_path / "shards")})
    assert (
        spark.read.parquet(str(tmp_path / "shards")).select("shard").distinct().count()
        > 1
    )
