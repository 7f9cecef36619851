"""Feature preparation, statistics, models and metrics on any DataFrame.

Operators take column names as arguments. Rows stay on the executors; only model-sized results,
such as sums, coefficients and centroids, are collected to the driver, and only after a size check.

The operators are grouped into ``features``, ``splits``, ``statistics``, ``regression``, ``trees``
with ``cutoffs``, ``clustering``, ``recommendation`` and ``metrics``. They share four distributed
primitives: ``lookups`` (skewed joins), ``running`` (running totals), ``passes`` (iterative fits)
and ``matching`` (top-k items per query).
"""
