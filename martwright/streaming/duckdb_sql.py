"""DuckDB reference queries for the expected streaming output after all input is processed."""

from martwright.plans.cards.duckdb_sql import ID_CARDS
from martwright.plans.claims.duckdb_sql import FILLED_CLAIMS
from martwright.plans.sales.duckdb_sql import CURRENT_SALES_TOTALS, MONTHLY_MODEL_SERIES

STREAMED_SALES_TOTALS = CURRENT_SALES_TOTALS

STREAMED_MODEL_SERIES = f"""
SELECT model_region, time_index, quantity, amount FROM ({MONTHLY_MODEL_SERIES})
"""

STREAMED_ID_CARDS = ID_CARDS

STREAMED_CLAIMS = FILLED_CLAIMS
