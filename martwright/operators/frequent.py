"""Approximate heavy-hitter detection without grouping by the column."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find values that make up at least ``min_share`` of each column's non-null rows, in a single pass.

    A frequent-items sketch with m counters has an error below 4/m of the row count. With an error bound
    of ``min_share / 8`` and a threshold of ``0.75 * min_share``, every value that reaches ``min_share``
    is reported and none below ``min_share / 2`` is.
    """
    n_counters = math.ceil(32 / min_share)
    max_results = math.ceil(2 / min_share)
    summaries = ", ".join(
        f"struct('{name}' AS key_name, count({name}) AS total_rows, "
        f"approx_top_k({name}, {max_results + 1}, {n_counters}) "
        f"FILTER (WHERE {name} IS NOT NULL) AS top)"
        for name in columns
    )
    return (
        df.selectExpr(f"array({summaries}) AS summaries")
        .selectExpr("inline(summaries)")
        .selectExpr(
            "key_name", "inline(top) AS (key_value, row_estimate)", "total_rows"
        )
        .filter(col("row_estimate") >= 0.75 * min_share * col("total_rows"))
    )
