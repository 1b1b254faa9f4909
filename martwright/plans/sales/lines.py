"""Key, revision and cancellation conventions for order lines in the sales feed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame

from martwright.functions.dates import as_date

# The highest revision of a line supersedes the others, regardless of arrival order.
LINE_KEY = ("sales_order_number", "sales_order_line_number")
REVISION_COLUMN = "revision_number"

# A revision with quantity 0 cancels its line.
NOT_CANCELLED = "order_quantity <> 0"


def split_by_recorded_at(
    sales: DataFrame, batch_starts: Iterable[date | str]
) -> Iterator[DataFrame]:
    """Split rows into batches by ``recorded_at``: one before the first start date, then one per start."""
    for start in sorted(map(as_date, batch_starts)):
        yield sales.filter(f"recorded_at < TIMESTAMP_NTZ '{start}'")
        sales = sales.filter(f"recorded_at >= TIMESTAMP_NTZ '{start}'")
    yield sales
