from bisect import bisect_left, bisect_right
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from martwright.operators.frequent import find_heavy_hitters
from martwright.plans.sales import duckdb_sql, jobs
from martwright.plans.sales.estimates import (
    active_customers,
    estimate_order_value_quantiles,
)
from martwright.plans.sales.fiscal import (
    CALENDAR,
    FiscalYears,
    build_calendar_from_sales,
)
from martwright.plans.sales.totals import GROUP, StoredTotals
from martwright.sources.catalog import CUSTOMERS, PRODUCTS, SALES, TERRITORIES
from martwright.sources.published import OutputFolder
from martwright.sources.tables import create_local_df
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_final_plan,
    record_opened_folders,
    run_sql,
    make_sale,
    measure_shuffle_rows,
    fail_before_commit,
    write_tables,
)


def test_mining_tables_apply_job_parameters(spark, scrambled_dir):
    jobs.sales_features(spark, scrambled_dir, as_of="2020-02-29")
    assert_rows(
        spark.sql("SELECT DISTINCT age FROM sales_features"), [(40,), (64,), (None,)]
    )

    series_df = jobs.monthly_model_series(
        spark, scrambled_dir, [("lock ", "L"), ("Road-650", None)]
    )
    assert {row.model_region.split()[0] for row in series_df.dropna().collect()} == {
        "L",
        "R650",
    }

    fy2007_sql = duckdb_sql.BASKET_LINES.replace(
        "fiscal_year = 2008", "fiscal_year = 2007"
    )
    assert assert_matches_sql(
        jobs.basket_lines(spark, scrambled_dir, "2007"), scrambled_dir, fy2007_sql
    )

    gear_sql = duckdb_sql.TARGET_MAIL.replace("BIKES", "GEAR")
    assert assert_matches_sql(
        jobs.target_mail(spark, scrambled_dir, category="gear"), scrambled_dir, gear_sql
    )


def test_basket_lines_pushes_down_year_filter_and_prunes_columns(
    spark, sample_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_final_plan(jobs.basket_lines(spark, sample_dir))
    assert "GreaterThanOrEqual(order_date_key,20070700)" in plan
    assert "extended_amount" not in plan and "birth_date" not in plan


def test_rerun_completes_interrupted_publish(
    spark, scrambled_dir, output_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_before_commit(patch, "target_mail")
        jobs.mining_views_publish(spark, scrambled_dir, output_dir)
    for row in jobs.mining_views_publish(spark, scrambled_dir, output_dir).collect():
        expected_sql = getattr(duckdb_sql, row.table_name.upper())
        assert (
            assert_matches_sql(spark.table(row.table_name), scrambled_dir, expected_sql)
            == row.row_count
        )


def test_totals_are_sorted_by_key_and_overwritten_on_rerun(
    spark, scrambled_dir, output_dir
):
    jobs.sales_totals(spark, scrambled_dir, output_dir)
    totals_df = jobs.sales_totals(spark, scrambled_dir, output_dir)
    assert_matches_sql(totals_df, scrambled_dir, duckdb_sql.SALES_TOTALS)
    key_tables = [
        pq.read_table(file, columns=list(GROUP))
        for file in sorted(totals_df.inputFiles())
    ]
    keys = [
        tuple(row.values())
        for table in key_tables
        for row in table.drop_null().to_pylist()
    ]
    assert keys == sorted(keys)


def test_incremental_totals_match_full_recompute_after_each_batch(
    spark, tmp_path, output_dir, monkeypatch
):
    march = datetime(2008, 3, 1)
    batches = [
        [
            make_sale("A", discount_amount=0.1),
            make_sale("B", discount_amount=0.2),
            make_sale("C"),
            make_sale("D", order_date=None),
        ],
        [
            make_sale("A", revision=3, order_date=march),
            make_sale("B", revision=2),
            make_sale("D", revision=5, order_quantity=0),
        ],
        [
            make_sale("A", revision=2),
            make_sale("D", revision=4),
            make_sale("B", revision=2),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        batch_df = SALES.read(
            spark, write_tables(tmp_path / str(batch_id), {SALES: rows})
        )
        cumulative_dir = write_tables(tmp_path / "all", {SALES: rows})
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(OSError):
                fail_before_commit(patch, "current_totals")
                StoredTotals(OutputFolder(spark, output_dir)).apply(batch_df)
            OutputFolder(spark, output_dir).table("line_changes").compact()
        totals = StoredTotals(OutputFolder(spark, output_dir))
        totals.apply(batch_df)
        assert_matches_sql(
            totals.read(), cumulative_dir, duckdb_sql.CURRENT_SALES_TOTALS
        )
    assert [row.total_discount_amount for row in totals.read().collect()] == [0.0, 0.0]


def apply_to_totals(spark, base_dir, *rows):
    totals = StoredTotals(OutputFolder(spark, base_dir / "output"))
    totals.apply(
        create_local_df(
            spark, [[*map(row.get, SALES.schema.names)] for row in rows], SALES.ddl
        )
    )
    return totals.read()


def test_single_row_batch_reads_only_affected_partitions(spark, tmp_path, monkeypatch):
    apply_to_totals(
        spark,
        tmp_path,
        *(
            make_sale(f"SO{n}00", order_date=datetime(2008, 1 + n % 6, 1))
            for n in range(60)
        ),
    )
    with monkeypatch.context() as patch:
        opened_folders = record_opened_folders(patch)
        patch.setattr(StoredTotals, "read", lambda self: None)
        apply_to_totals(
            spark, tmp_path, make_sale("SO600", revision=2, order_quantity=0)
        )
    assert {name: len(folders) for name, folders in opened_folders.items()} == {
        "line_changes": 1,
        "current_totals": 1,
    }
    assert (
        sum(row.record_count for row in apply_to_totals(spark, tmp_path).collect())
        == 59
    )


def test_large_discount_is_summed_exactly_or_rejected_before_changelog_write(
    spark, tmp_path
):
    def apply_and_get_discount(*rows):
        return apply_to_totals(spark, tmp_path, *rows).first().total_discount_amount

    assert (
        apply_and_get_discount(
            make_sale("A", discount_amount=1e21), make_sale("B", discount_amount=0.1)
        )
        == 1e21
    )
    with pytest.raises(PySparkException, match="order C is too large"):
        apply_and_get_discount(make_sale("C", discount_amount=-1e300))
    assert apply_and_get_discount(make_sale("A", revision=2)) == 0.1


def test_quantiles_preserve_decimal_precision(spark):
    base = Decimal("123456789012345.6789")
    rows = [(20080101, 1, str(n), base + Decimal(n) / 10_000) for n in range(100)] + [
        (20080101, 2, "x", base)
    ]
    ddl = "order_date_key int, currency_key long, sales_order_number string, sales_amount decimal(19,4)"
    expected = [
        (2008, 1, 100, rows[49][3], rows[89][3], rows[98][3]),
        (2008, 2, 1, base, base, base),
    ]
    assert_rows(
        estimate_order_value_quantiles(create_local_df(spark, rows, ddl)), expected
    )


def test_sales_are_aggregated_by_order_due_and_ship_date(spark, tmp_path):
    date_keys = {
        "order_date_key": 20080930,
        "due_date_key": 20081001,
        "ship_date_key": 20080230,
    }
    rows = [
        make_sale("A", **date_keys),
        make_sale("A", **date_keys),
        make_sale("B", **date_keys),
        make_sale("B", revision=2, order_quantity=0, **date_keys),
    ]
    rows.append(
        make_sale(
            "C", **dict.fromkeys(date_keys, 20081001) | {"ship_date_key": 20081002}
        )
    )
    data_dir = write_tables(tmp_path, {SALES: rows})
    assert_rows(
        jobs.fiscal_calendar_sales(spark, data_dir).drop("full_date"),
        [
            (20080930, 2008, 2, 4, 10, 0, 0, 10),
            (20081001, 2009, 1, 1, 10, 20, 0, 10),
            (20081002, 2009, 1, 1, 0, 0, 10, 10),
        ],
    )
    january_start_df = build_calendar_from_sales(
        SALES.read(spark, data_dir), first_month=1
    )
    assert_rows(
        january_start_df.drop("date_key", "full_date"),
        [(2008, 2, 3), (2008, 2, 4), (2008, 2, 4)],
    )


def test_custom_calendar_is_used_as_is_unless_keys_are_null_or_duplicated(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, {SALES: [make_sale()]})
    calendar_row = (20080115, date(2008, 1, 15), 53, 7, 9)
    result_df = jobs.fiscal_calendar_sales(
        spark, data_dir, calendar=create_local_df(spark, [calendar_row], CALENDAR.ddl)
    )
    assert_rows(result_df, [(*calendar_row, 10, 10, 10, 10)])
    for invalid_row in (
        (1, *calendar_row[1:]),
        (None, date(2008, 1, 16), *calendar_row[2:]),
    ):
        with pytest.raises(ValueError, match="null or repeated"):
            jobs.fiscal_calendar_sales(
                spark,
                data_dir,
                calendar=create_local_df(
                    spark, [calendar_row, invalid_row], CALENDAR.ddl
                ),
            )


def test_mining_tables_derive_fiscal_year_from_start_month_or_stored_calendar(
    spark, sample_dir, output_dir
):
    jobs.fiscal_calendar_sales(spark, sample_dir, output_dir, first_month=3)
    expected_sql = f"""SELECT order_number, line_number, model FROM ({duckdb_sql.SALES_FEATURES})
                   WHERE calendar_year * 100 + month BETWEEN 200703 AND 200802"""
    for fiscal in (
        FiscalYears(3),
        FiscalYears(calendar=f"{output_dir}/fiscal_calendar"),
    ):
        assert assert_matches_sql(
            jobs.basket_lines(spark, sample_dir, fiscal=fiscal),
            sample_dir,
            expected_sql,
        )


def test_late_arriving_records_restate_closed_month(spark, tmp_path):
    late_arrival = {"recorded_at": datetime(2008, 2, 1)}
    rows = [
        make_sale("revised"),
        make_sale("revised", revision=2, sales_amount=Decimal(15), **late_arrival),
    ]
    rows += [
        make_sale("cancelled"),
        make_sale("cancelled", revision=2, order_quantity=0, **late_arrival),
    ]
    rows += [make_sale("late", sales_amount=Decimal(1), **late_arrival)] * 2
    restated_df = jobs.sales_month_restatements(
        spark, write_tables(tmp_path, {SALES: rows})
    )
    assert_rows(restated_df, [(200801, 1, 2, 20, 2, 16, -4)])


def test_coverage_reports_first_exclusion_reason(spark, tmp_path):
    overrides_by_outcome = {
        "included": {},
        "unknown_product": {"product_key": 9, "customer_key": 9},
        "no_category": {"product_key": 2},
        "unknown_customer": {"customer_key": 9},
        "no_territory": {"customer_key": 2},
    }
    tables = {
        SALES: [
            make_sale(order_date_key=20080230, product_key=9),
            *(make_sale(**overrides) for overrides in overrides_by_outcome.values()),
        ],
        PRODUCTS: [{"product_key": 1, "category_name": "Bikes"}, {"product_key": 2}],
        CUSTOMERS: [{"customer_key": 1, "sales_territory_key": 1}, {"customer_key": 2}],
        TERRITORIES: [{"sales_territory_key": 1}],
    }
    coverage_df = jobs.sales_feature_coverage(spark, write_tables(tmp_path, tables))
    assert_rows(
        coverage_df,
        [
            (None, "bad_date", 1, 10),
            *((2008, outcome, 1, 10) for outcome in overrides_by_outcome),
        ],
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        f"""SELECT sales_territory_key, order_date_key // 100 AS order_month, count(*),
                   count(DISTINCT customer_key), count(DISTINCT sales_order_number)
            FROM ({duckdb_sql.DATED_SALES}) GROUP BY sales_territory_key, ROLLUP (order_month)""",
    ).fetchall()
    estimates = {
        row[:2]: row[2:]
        for row in jobs.approx_active_customers(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for territory, month, row_count, *distinct_counts in exact_rows:
        assert estimates[territory, month][0] == row_count
        assert estimates[territory, month][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_sketches_stay_within_tolerance_at_high_cardinality(spark):
    sales_df = spark.range(300_000).selectExpr(
        "1L AS sales_territory_key",
        "int(20080101 + id % 2 * 100) AS order_date_key",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS customer_key",
        "string(id div 3) AS sales_order_number",
    )
    all_time_row = active_customers(sales_df).filter("order_month IS NULL").first()
    assert all_time_row[3:] == pytest.approx((295_802, 100_000), rel=0.05)
    (heavy_hitter,) = find_heavy_hitters(
        sales_df, ["customer_key"], min_share=0.01
    ).collect()
    assert heavy_hitter == ("customer_key", -1, pytest.approx(3000, abs=1500), 300_000)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        f"""SELECT fiscal_year, currency_key, list(worth ORDER BY worth)
            FROM (SELECT fiscal_year, currency_key, sales_order_number, sum(sales_amount) AS worth
                  FROM ({duckdb_sql.DATED_SALES}) GROUP BY ALL) GROUP BY ALL""",
    ).fetchall()
    estimates = {
        row[:2]: row
        for row in jobs.approx_order_value_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for year, currency, values in exact_rows:
        row, tolerance = estimates[year, currency], 0.002 * len(values) + 1
        assert row.order_count == len(values)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_reports_all_heavy_hitters(spark, data_dir):
    heavy_hitters = jobs.approx_heavy_keys(spark, data_dir).collect()
    table_by_key = {
        "customer_key": "fact_internet_sales",
        "product_key": "fact_internet_sales",
        "agent_id": "policy_versions",
        "entity_id": "case_store",
    }
    for key, table in table_by_key.items():
        count_sql = (
            f"SELECT {key}, count(*) FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL"
        )
        counts = dict(run_sql(data_dir, count_sql).fetchall())
        total = sum(counts.values())
        reported = {row.key_value: row for row in heavy_hitters if row.key_name == key}
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(reported)
        for value, row in reported.items():
            assert row.total_rows == total and counts[value] >= 0.005 * total
            assert abs(row.row_estimate - counts[value]) <= 0.005 * total


def test_rollup_counts_distinct_orders_at_each_level_without_expanding_rows(
    spark, tmp_path
):
    product_categories = {1: ("A", None), 2: ("a ", "X"), 3: ("B", "X")}
    tables = {
        TERRITORIES: [{"sales_territory_key": 1}],
        CUSTOMERS: [{"customer_key": 1, "sales_territory_key": 1}],
        PRODUCTS: [
            {
                "product_key": key,
                "category_name": category,
                "subcategory_name": subcategory,
            }
            for key, (category, subcategory) in product_categories.items()
        ],
        SALES: [
            *(make_sale("mixed", product_key=key) for key in (1, 1, 2, 3)),
            make_sale("mixed", order_date_key=20080701),
            make_sale("plain"),
            make_sale(None),
        ],
    }
    rollup_df = jobs.fiscal_sales_rollup(spark, write_tables(tmp_path, tables))
    assert max(measure_shuffle_rows(rollup_df, "sales_order_number")) == 6
    order_and_line_counts = {
        (0, None, None, None): (2, 7),
        (1, 2008, None, None): (2, 6),
        (1, 2009, None, None): (1, 1),
        (2, 2008, "A", None): (2, 5),
        (2, 2008, "B", None): (1, 1),
        (2, 2009, "A", None): (1, 1),
        (3, 2008, "A", None): (2, 4),
        (3, 2008, "A", "X"): (1, 1),
        (3, 2008, "B", "X"): (1, 1),
        (3, 2009, "A", None): (1, 1),
    }
    assert_rows(
        rollup_df,
        [
            (*group, orders, lines, Decimal(10 * lines), Decimal(0))
            for group, (orders, lines) in order_and_line_counts.items()
        ],
    )
