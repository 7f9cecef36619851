"""Tests for feature drift against a brute-force comparison of each period with all earlier rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from rowcast.operators.features.encoding import Features
from rowcast.operators.statistics.drift import compute_historical_drift

FEATURES = Features(numeric=("number",), categorical=("label",))
LABELS = ["", " ", "US", "us", "é", "é"]


@pytest.mark.parametrize("n_periods", [1, 2, 8, 17])
def test_drift_matches_ks_statistic_and_total_variation_distance(spark, n_periods):
    rng = np.random.default_rng(n_periods)
    periods = np.arange(200) % n_periods
    pdf = pd.DataFrame(
        {
            "period": periods**2,
            "number": rng.integers(-9, 9, 200) + periods % 3 * 10,
            "label": np.take(LABELS, rng.integers(0, 2, 200) + periods % 5),
        }
    )
    result = compute_historical_drift(
        spark.createDataFrame(pdf), col("period"), FEATURES
    ).collect()
    assert (
        len({(row.period, row.feature) for row in result})
        == len(result)
        == 2 * (n_periods - 1)
    )
    for row in result:
        current = pdf[row.feature][pdf.period == row.period]
        baseline = pdf[row.feature][pdf.period < row.period]
        values = {*current, *baseline}
        if row.feature == "number":
            drift = max(
                abs((current <= x).mean() - (baseline <= x).mean()) for x in values
            )
            n_unseen = None
        else:
            drift = (
                sum(abs((current == x).mean() - (baseline == x).mean()) for x in values)
                / 2
            )
            n_unseen = (~current.isin(baseline)).sum()
        assert row[2:] == (len(current), len(baseline), pytest.approx(drift), n_unseen)
