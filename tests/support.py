"""Test helpers for writing small input tables and comparing results."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.sources import catalog
from martwright.sources.files import Folder
from martwright.sources.published import PublishedTable
from martwright.sources.tables import Table, create_local_df

ALL_TABLES = [table for table in vars(catalog).values() if isinstance(table, Table)]


def write_tables(data_dir, rows_by_table):
    """Append dict rows to each table under ``data_dir`` as one Parquet file. Omitted columns are null."""
    for table, rows in rows_by_table.items():
        table_dir = Path(table.path(data_dir))
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(table.path(data_dir)).to_pylist()


def stored(spark, output_dir, table_name):
    return PublishedTable(spark, f"{output_dir}/{table_name}").read()


def make_sale(order="A", line=1, revision=1, **overrides):
    """Build a valid sales row whose customer, product and territory keys default to 1."""
    money_columns = "unit_price extended_amount product_standard_cost total_product_cost sales_amount"
    int_columns = "product_key customer_key promotion_key currency_key sales_territory_key order_quantity"
    return {
        "sales_order_number": order,
        "sales_order_line_number": line,
        "revision_number": revision,
        **dict.fromkeys(int_columns.split(), 1),
        **dict.fromkeys([*money_columns.split(), "tax_amt", "freight"], Decimal(10)),
        **dict.fromkeys(["order_date_key", "due_date_key", "ship_date_key"], 20080115),
        **dict.fromkeys(["unit_price_discount_pct", "discount_amount"], 0.0),
        **dict.fromkeys(["order_date", "recorded_at"], datetime(2008, 1, 15)),
        **overrides,
    }


def run_sql(data_dir, sql):
    """Run DuckDB SQL with every table in ``data_dir`` as a view, and return the open cursor."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection.execute(sql)


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    non_floats = [
        value.normalize() if isinstance(value, Decimal) else value
        for value in non_floats
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (collect_rows(df), expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame matches the DuckDB query result, and return the row count."""
    cursor = run_sql(data_dir, sql)
    assert df.columns == [column[0] for column in cursor.description]
    expected = cursor.fetchall()
    assert_rows(df, expected)
    return len(expected)


def evaluate(spark, ddl, inputs, expression):
    """Return the expression's value for each input row, in input order."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        value
        for (value,) in collect_rows(
            create_local_df(spark, rows, ddl).select(expression)
        )
    ]


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_rows(df, *columns):
    """Execute the DataFrame and return the row count of each shuffle that includes all ``columns``."""
    return get_shuffle_row_counts(_collect_shuffle_metrics(df), *columns)


def get_shuffle_row_counts(shuffles, *columns):
    """Return the row count of each shuffle whose schema includes all ``columns``."""
    return [
        row_count
        for schema, row_count in shuffles
        if all(f"{column}:" in schema for column in columns)
    ]


def record_shuffles(monkeypatch):
    """Return a list that collects the schema and row count of each shuffle in later Parquet writes."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(self, *args, **kwargs):
        shuffles.extend(_collect_shuffle_metrics(self._df))
        original_write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return shuffles


def _collect_shuffle_metrics(df):
    df.collect()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += map(children.apply, range(children.size()))
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((node.schema().catalogString(), row_count))
    return shuffles


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    context = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += context.statusTracker().getJobIdsForGroup(group_id)


def record_opened_folders(monkeypatch):
    """Return a dict that collects, by table name, the partition or write folders opened after this call."""
    folders_by_table = {}
    original_open = PublishedTable._open

    def record_and_open(self, folders):
        folders_by_table.setdefault(Path(self.path).name, set()).update(
            Path(folder).name for folder in folders
        )
        return original_open(self, folders)

    monkeypatch.setattr(PublishedTable, "_open", record_and_open)
    return folders_by_table


def fail_before_commit(monkeypatch, table_name):
    """Make jobs fail after writing the named table's data files but before committing them."""
    original_create_text = Folder.create_text

    def create_text_or_fail(self, name, text):
        if self.url.endswith(f"/{table_name}/_versions"):
            raise OSError("stopped for the test")
        original_create_text(self, name, text)

    monkeypatch.setattr(Folder, "create_text", create_text_or_fail)
