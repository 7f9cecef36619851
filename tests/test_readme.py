"""Smoke test for the Python example in the README."""

import re
from pathlib import Path

from rowcast.sources.tables import HOUSES


def test_readme_example_runs(built):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"houses": built.frame(HOUSES)}
    exec(example, namespace)
    assert namespace["tuned"].holdout.n_rows > 0
