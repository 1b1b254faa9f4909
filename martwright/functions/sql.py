"""SQL UDFs. Spark inlines their bodies, so they run like built-in expressions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from martwright.functions.dates import is_valid_day_sql
from martwright.functions.lists import parse_integer_list_sql

SQL_FUNCTION_DEFINITIONS = (
    """
    two_digits(n INT) RETURNS STRING
    COMMENT 'A number from 0 to 99 as two characters; null outside that range'
    RETURN IF(n >= 0 AND n <= 99, lpad(string(n), 2, '0'), NULL)
    """,
    f"""
    build_date(y INT, m INT, d INT) RETURNS TIMESTAMP_NTZ
    COMMENT 'Midnight on the given day; null if there is no such day'
    RETURN CASE
        WHEN least(y, m, d) >= 1 AND y <= 9999 AND m <= 12 AND d <= 31
         AND {is_valid_day_sql("(y * 10000L + m * 100L + d)")}
        THEN CAST(make_date(y, m, d) AS TIMESTAMP_NTZ) END
    """,
    """
    minimum_date(x TIMESTAMP_NTZ, y TIMESTAMP_NTZ) RETURNS TIMESTAMP_NTZ
    COMMENT 'x if it is known not to be after y, otherwise y; unlike least, a null y gives null'
    RETURN IF(x <= y, x, y)
    """,
    f"""
    split_integers(items STRING) RETURNS TABLE (item_number INT, val BIGINT)
    COMMENT 'One row per item of a comma-separated list; no rows for a null or malformed list'
    RETURN SELECT pos + 1, col FROM (SELECT posexplode({parse_integer_list_sql("items")}))
    """,
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``two_digits``, ``build_date``, ``minimum_date`` and ``split_integers``."""
    for definition in SQL_FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
