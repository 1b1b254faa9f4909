"""Gap and overlap checks for the validity intervals of product versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from martwright.functions import alias_columns
from martwright.functions.text import normalize_text


def find_version_problems(products: DataFrame) -> DataFrame:
    """Return one row per version and ``problem``: empty, equal_start, gap or overlap.

    Each version is compared with the earlier non-empty version that ends last, not the previous
    row, so a long version that spans several later ones overlaps them all. A null start or end
    date is unbounded. Window size is limited by the size of the product catalogue.
    """
    versions = products.dropna(subset="product_alternate_key").select(
        "product_key",
        "start_date",
        "end_date",
        *alias_columns(
            product_alternate_key=normalize_text("product_alternate_key"),
            is_empty=expr("(end_date <= start_date) IS TRUE"),
        ),
    )
    version_window = Window.partitionBy("product_alternate_key").orderBy(
        "start_date", "product_key"
    )
    # The bitwise complement makes max() pick the lowest product key when end dates tie.
    end_sort_key = (
        "struct(end_date IS NULL AS open, end_date, ~product_key AS rank, product_key)"
    )
    latest_ending_version = F.max(expr(f"IF(is_empty, NULL, {end_sort_key})"))
    compared = versions.withColumns(
        {
            "twin": F.min("product_key").over(
                Window.partitionBy("product_alternate_key", "start_date")
            ),
            "before": latest_ending_version.over(
                version_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    ).withColumn("follows", expr("NOT is_empty AND before IS NOT NULL"))
    checks_sql = """stack(4,
        is_empty,           'empty',       NULL, NULL, NULL,
        twin < product_key, 'equal_start', twin, NULL, NULL,
        follows AND before.end_date < start_date,
            'gap', before.product_key, before.end_date, start_date,
        follows AND (before.end_date <= start_date) IS NOT TRUE,
            'overlap', before.product_key, start_date, least(before.end_date, end_date)
    ) AS (found, problem, other_product_key, from_date, to_date)"""
    check_results = compared.selectExpr(
        "product_alternate_key", "product_key", checks_sql
    )
    return check_results.filter("found").drop("found")
