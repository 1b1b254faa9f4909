"""Column expressions. All except the XML reader use built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str

# Output data type for monetary totals.
MONEY_TOTAL_TYPE = "decimal(29,4)"


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Build a select list from ``output_name=source`` arguments, preserving their order."""
    return [as_column(source).alias(name) for name, source in columns.items()]
