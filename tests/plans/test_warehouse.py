import csv
import json
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from martwright.functions.text import COLLATIONS
from martwright.plans.sales.duckdb_sql import current_lines_sql
from martwright.plans.sales.features import Warehouse
from martwright.plans.warehouse import duckdb_sql, jobs
from martwright.plans.warehouse.constraints import Constraints, find_all_violations
from martwright.plans.warehouse.facts import (
    MergedFacts,
    classify_load_outcomes,
    get_loadable_rows,
    get_quarantined_rows,
)
from martwright.plans.warehouse.teams import compute_team_totals
from martwright.sources.catalog import CUSTOMERS, PRODUCTS, SALES, TERRITORIES
from martwright.sources.published import OutputFolder, PublishedTableSet
from martwright.sources.tables import Table, create_local_df
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_rows,
    record_opened_folders,
    run_sql,
    make_sale,
    measure_shuffle_rows,
    fail_before_commit,
    stored,
    write_tables,
)

RUN_TIME = datetime(2020, 1, 2, 3, 4, 5)


def test_load_retry_writes_valid_and_quarantined_rows_exactly_once(
    spark, scrambled_dir, output_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_before_commit(patch, "sales_facts")
        jobs.sales_fact_load(spark, scrambled_dir, output_dir)
    jobs.sales_fact_load(spark, scrambled_dir, output_dir)
    from_clause = f"""
        FROM fact_internet_sales f JOIN ({duckdb_sql.SALES_LOAD_OUTCOMES})
        USING (sales_order_number, sales_order_line_number, revision_number)"""
    sql_by_table = {
        "sales_facts": f"SELECT DISTINCT f.*, order_month {from_clause} WHERE outcome = 'loaded'",
        "sales_quarantine": f"""SELECT DISTINCT f.*, outcome AS reason {from_clause}
                                WHERE outcome SIMILAR TO '(bad|unknown)_.*'""",
    }
    for name, expected_sql in sql_by_table.items():
        assert assert_matches_sql(
            stored(spark, output_dir, name), scrambled_dir, expected_sql
        )
    for file in stored(spark, output_dir, "sales_facts").inputFiles():
        order_numbers = pq.ParquetFile(file).read()["sales_order_number"].to_pylist()
        assert "/order_month=" in file and order_numbers == sorted(order_numbers)


def test_load_shuffles_full_rows_only_once(spark, tmp_path, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("martwright.sources.scratch._TINY_BYTES", 0)
    valid_rows = [make_sale(f"SO{n}") for n in range(50)]
    month_change_rows = [
        make_sale("moved"),
        make_sale("moved", revision=2, order_date_key=20080301),
    ]
    invalid_revision_rows = [
        make_sale("spoilt"),
        make_sale("spoilt", revision=2, customer_key=9),
    ]
    tables = {
        TERRITORIES: [{"sales_territory_key": 1}],
        PRODUCTS: [{"product_key": 1}],
        CUSTOMERS: [{"customer_key": 1}],
        SALES: [
            *valid_rows,
            valid_rows[0],
            *[valid_rows[1]] * 12_000,
            *month_change_rows,
            *invalid_revision_rows,
        ],
    }
    raw = Warehouse.read(spark, write_tables(tmp_path, tables))
    outcomes_df = classify_load_outcomes(raw)
    loaded_df = get_loadable_rows(raw.sales, outcomes_df)
    quarantined_df = get_quarantined_rows(raw.sales, outcomes_df)
    assert measure_shuffle_rows(outcomes_df, "freight") == []
    assert sum(measure_shuffle_rows(loaded_df, "freight")) < 70
    assert max(measure_shuffle_rows(quarantined_df, "freight")) == 1
    assert_rows(
        loaded_df.select("sales_order_number", "order_month"),
        [
            ("moved", 200803),
            *((row["sales_order_number"], 200801) for row in valid_rows),
        ],
    )
    assert_rows(
        quarantined_df.select("sales_order_number", "reason"),
        [("spoilt", "unknown_customer")],
    )


def test_upsert_is_idempotent_and_preserves_all_columns(
    spark, scrambled_dir, output_dir
):
    jobs.sales_fact_upsert(spark, scrambled_dir, output_dir)
    rerun_df = jobs.sales_fact_upsert(spark, scrambled_dir, output_dir)
    assert_rows(rerun_df.select("action").distinct(), [("kept",)])
    merged_df = MergedFacts(OutputFolder(spark, output_dir)).read().drop("order_month")
    assert assert_matches_sql(merged_df, scrambled_dir, current_lines_sql())


def test_single_row_merge_reads_only_affected_bucket_and_partitions(
    spark, tmp_path, output_dir, monkeypatch
):
    def merge_batch(name, rows):
        facts.merge(SALES.read(spark, write_tables(tmp_path / name, {SALES: rows})))

    facts = MergedFacts(OutputFolder(spark, output_dir))
    merge_batch(
        "history",
        [
            make_sale(f"SO{n}00", order_date_key=20080101 + n % 6 * 100)
            for n in range(60)
        ],
    )
    opened_folders = record_opened_folders(monkeypatch)
    merge_batch("batch", [make_sale("SO600", revision=2, order_date_key=20080301)])
    assert len(opened_folders["order_months"]) == 1
    assert opened_folders["merged_sales"] == {
        "order_month=200801",
        "order_month=200803",
    }
    assert_rows(
        facts.read().filter("sales_order_number = 'SO600'").select("order_month"),
        [(200803,)],
    )


def test_quarantine_cascades_from_rejected_parent_to_child_rows(
    spark, tmp_path, output_dir, monkeypatch
):
    accounts = {
        1: ("a", 1, -1),
        2: ("A ", None, 0),
        3: ("a", 1, 0),
        4: ("b", 2, 0),
        5: ("c", 9, 0),
    }
    fields = (
        "customer_key",
        "customer_alternate_key",
        "sales_territory_key",
        "total_children",
    )
    tables = {
        TERRITORIES: [{"sales_territory_key": key} for key in (1, 2)],
        PRODUCTS: [{"product_key": 1}],
        CUSTOMERS: [
            dict(zip(fields, (key, *values))) for key, values in accounts.items()
        ],
        SALES: [make_sale(str(key), customer_key=key) for key in (2, 2, 4, 9)],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    jobs.warehouse_load(spark, data_dir, output_dir)
    write_tables(data_dir, {SALES: [make_sale("later", customer_key=2)]})
    with pytest.raises(OSError):
        fail_before_commit(monkeypatch, "dim_product")
        jobs.warehouse_load(spark, data_dir, output_dir)

    warehouse = PublishedTableSet(
        OutputFolder(spark, output_dir), "warehouse"
    ).current()
    reasons_by_table = {
        CUSTOMERS: [
            (1, "bad_value"),
            (3, "duplicate_key"),
            (4, "rejected_parent"),
            (5, "unknown_territory"),
        ],
        SALES: [(4, "rejected_parent"), (9, "unknown_customer")],
    }
    for table, expected in reasons_by_table.items():
        assert_rows(
            table.conform(warehouse.table(table.name).read()).select("customer_key"),
            [(2,)],
        )
        assert_rows(
            warehouse.table(f"{table.name}_quarantine")
            .read()
            .select("customer_key", "reason"),
            expected,
        )


def test_product_version_is_compared_to_prior_version_with_latest_end_date(
    spark, tmp_path
):
    def to_datetime(day):
        return day and datetime(2008, 1, day)

    periods = [(None, 10), (2, 3), (5, 5), (10, 12), (14, None), (14, None)]
    products = [
        {
            "product_key": key,
            "product_alternate_key": "p ",
            "start_date": to_datetime(start),
            "end_date": to_datetime(end),
        }
        for key, (start, end) in enumerate(periods)
    ]
    assert_rows(
        jobs.product_version_problems(
            spark, write_tables(tmp_path, {PRODUCTS: products})
        ),
        [
            ("P", 1, "overlap", 0, to_datetime(2), to_datetime(3)),
            ("P", 2, "empty", None, None, None),
            ("P", 4, "gap", 3, to_datetime(12), to_datetime(14)),
            ("P", 5, "equal_start", 4, None, None),
            ("P", 5, "overlap", 4, to_datetime(14), None),
        ],
    )


def test_rows_with_invalid_order_date_are_written_to_separate_table(
    spark, tmp_path, output_dir
):
    date_keys = {"leap": 20080229, "common": 20070229, "zero": 0}
    rows = [make_sale(order, order_date_key=key) for order, key in date_keys.items()]
    dates_df = jobs.sales_date_functions(
        spark, write_tables(tmp_path / "data", {SALES: rows}), output_dir
    )
    assert_rows(
        dates_df.select("built_date"), [(datetime(2008, 2, 29),), (None,), (None,)]
    )
    invalid_dates_df = stored(spark, output_dir, "impossible_dates")
    assert_rows(invalid_dates_df, [("common", 1, 1, 20070229), ("zero", 1, 1, 0)])


def test_new_accounts_get_sequential_surrogate_keys_and_reload_is_idempotent(
    spark, tmp_path, output_dir
):
    def load_customers(name, accounts):
        rows = [
            {"customer_key": key, "customer_alternate_key": account}
            for key, account in accounts.items()
        ]
        return jobs.customer_dimension_load(
            spark, write_tables(tmp_path / name, {CUSTOMERS: rows}), output_dir
        )

    load_customers("first", {50: "m"})
    incoming_accounts = {1: "z", 2: "Z ", 3: None, 4: "M", 5: "b"}
    expected = [(1, 50, "M", True), (2, 5, "B", True), (3, 1, "Z", True)]
    assert_rows(load_customers("second", incoming_accounts), expected)
    assert_rows(
        stored(spark, output_dir, "rejected_customers").select("source_key", "reason"),
        [(2, "repeated_account"), (3, "no_account"), (4, "existing_account")],
    )
    assert_rows(load_customers("again", incoming_accounts), expected)
    CUSTOMERS.conform(stored(spark, output_dir, "customer_dimension"))


def test_first_purchase_update_changes_only_corrected_dates(
    spark, scrambled_dir, output_dir
):
    jobs.customer_first_purchase_update(spark, scrambled_dir, output_dir)
    expected_sql = f"""
        SELECT c.* REPLACE (coalesce(new_date, date_first_purchase) AS date_first_purchase)
        FROM dim_customer c LEFT JOIN ({duckdb_sql.FIRST_PURCHASE_CORRECTIONS}) USING (customer_key)"""
    assert assert_matches_sql(
        stored(spark, output_dir, "corrected_customers"), scrambled_dir, expected_sql
    )


def test_constraint_suite_matches_individual_checks(spark, scrambled_dir, output_dir):
    violation_counts = Counter()
    for row in jobs.warehouse_constraint_suite(
        spark, scrambled_dir, output_dir
    ).collect():
        is_column_rule = "found" in json.loads(row.offender)
        violation_counts[
            row.table_name if is_column_rule else row.violation
        ] += row.row_count

    def aggregate(agg_expr, query):
        return run_sql(scrambled_dir, f"SELECT {agg_expr} FROM ({query})").fetchone()[0]

    assert violation_counts["primary_key"] == aggregate(
        "sum(row_count)", duckdb_sql.DUPLICATE_LINES
    )
    assert violation_counts["unique_key"] == aggregate(
        "count(*)", duckdb_sql.UNIQUE_KEY_VIOLATIONS
    )
    assert violation_counts["foreign_key"] + violation_counts["date_key"] == aggregate(
        "sum(row_count)", duckdb_sql.FOREIGN_KEY_VIOLATIONS
    )
    assert violation_counts["dim_customer"] == aggregate(
        "count(*)", duckdb_sql.CUSTOMER_COLUMN_VIOLATIONS
    )
    assert violation_counts["fact_internet_sales"] > 0


def test_constraint_suite_checks_self_referencing_composite_foreign_key(spark):
    table = Table("accounts", "book string, id int, parent_book string, parent_id int")
    rows = [("a", 1, None, 7), ("a", 2, "A ", 1), ("a", 3, "b", 1)]
    constraints = Constraints(
        ("book", "id"), foreign_keys={("parent_book", "parent_id"): table}
    )
    assert_rows(
        find_all_violations(
            {table: create_local_df(spark, rows, table.ddl)}, {table: constraints}
        ),
        [
            (
                "accounts",
                "foreign_key",
                "parent_book,parent_id",
                '{"parent_book":"B","parent_id":1}',
                1,
            )
        ],
    )


def test_descriptions_match_using_language_collation(spark, tmp_path):
    cases = {
        "french": (["Vélo", "VÉLO  ", "velo", "  "], [0, 0, 2]),
        "chinese": (["车 Vélo", "车 velo", "轮", None], [0, 0, 2]),
        "japanese": (["くるま", "クルマ", "ぐるま", ""], [0, 0, 2]),
        "turkish": (["ışık", "IŞIK", "işik", "İŞİK"], [0, 0, 2, 2]),
        "german": (["Räder", "RÄDER", "Rader", " Räder"], [0, 0, 2, 3]),
        "arabic": (["كتب", "كَتَبَ", "Vélo كَتَبَ", "VÉLO كَتَبَ "], [0, 1, 2, 2]),
        "hebrew": (["שלום", "שלום ", "Vélo", None], [0, 0, 2]),
        "thai": (["ไม", "ไม้", "ไม้", None], [0, 1, 1]),
    }
    products = [
        {"product_key": key}
        | {
            f"{language}_description": texts[key]
            for language, (texts, _) in cases.items()
        }
        for key in range(4)
    ]
    assert_rows(
        jobs.match_locale(spark, write_tables(tmp_path, {PRODUCTS: products})),
        [
            (language, key, group_key, group_keys.count(group_key))
            for language, (_, group_keys) in cases.items()
            for key, group_key in enumerate(group_keys)
        ],
    )


def test_arabic_diacritics_match_only_when_canonically_equivalent(spark, tmp_path):
    fatha = "\u064e"
    shadda = "\u0651"
    madda = "\u0653"
    texts = [
        f"ك{fatha}{shadda}ب",
        f"ك{shadda}{fatha}ب",
        f"كب{fatha}{shadda}",
        "آب",
        f"ا{madda}ب",
        "اب",
    ]
    products = [
        {"product_key": key, "arabic_description": text}
        for key, text in enumerate(texts)
    ]
    matched_df = jobs.match_locale(spark, write_tables(tmp_path, {PRODUCTS: products}))
    assert_rows(
        matched_df.select("product_key", "group_key"), enumerate([0, 0, 2, 3, 3, 5])
    )


def test_sample_description_matches_agree_with_unicode_normalization(spark, sample_dir):
    to_hiragana = {katakana: katakana - 0x60 for katakana in range(0x30A1, 0x30F7)}

    def normalize_text(text, language):
        text = unicodedata.normalize("NFC", text.rstrip(" ")).translate(to_hiragana)
        if language == "turkish":
            text = text.replace("I", "ı").replace("İ", "i")
        decomposed = unicodedata.normalize("NFD", text.lower())
        return "".join(
            c
            for c in decomposed
            if language != "chinese" or not unicodedata.combining(c)
        )

    groups = defaultdict(list)
    for row, language in product(read_rows(sample_dir, PRODUCTS), COLLATIONS):
        if text := normalize_text(row[f"{language}_description"] or "", language):
            groups[language, text].append(row["product_key"])
    expected = [
        (lang, key, min(keys), len(keys))
        for (lang, _), keys in groups.items()
        for key in keys
    ]
    assert_rows(jobs.match_locale(spark, sample_dir), expected)


def test_csv_export_preserves_special_characters_in_names(
    spark, scrambled_dir, output_dir
):
    names_by_key = {
        row["product_key"]: row["english_product_name"]
        for row in read_rows(scrambled_dir, PRODUCTS)
    }
    exported_df = jobs.product_report_export(spark, scrambled_dir, output_dir, RUN_TIME)
    assert_rows(
        exported_df,
        [("sampleReport_20200102030405", *item) for item in names_by_key.items()],
    )
    for key, name in names_by_key.items():
        (csv_path,) = Path(
            output_dir, "sampleReport_20200102030405", f"product_key={key}"
        ).glob("*.csv")
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            assert list(csv.reader(csv_file)) == [
                ["Product Key", "English Product Name"],
                [str(key), name],
            ]


def test_export_writes_only_requested_products_and_never_overwrites(
    spark, scrambled_dir, output_dir
):
    exported_df = jobs.product_report_export(
        spark, scrambled_dir, output_dir, RUN_TIME, ["3", "03", "999"]
    )
    assert_rows(exported_df.select("product_key"), [(3,)])
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.product_report_export(spark, scrambled_dir, output_dir, RUN_TIME, ["4"])


@pytest.mark.parametrize("key", [None, "", "three", "1.5"])
def test_export_rejects_invalid_product_key(spark, scrambled_dir, output_dir, key):
    with pytest.raises(ValueError, match="not a product key"):
        jobs.product_report_export(
            spark, scrambled_dir, output_dir, RUN_TIME, ["1", key]
        )
    assert not Path(output_dir).exists()


def test_team_totals_include_all_descendants(spark):
    employees_df = create_local_df(
        spark, [(1, None), (2, 1), (3, 2)], "employee_key bigint, parent_key bigint"
    )
    amount_rows = [(3, 2.0), (3, 2.0), (1, 1.0), (2, None), (9, 5.0), (None, 5.0)]
    teams_df = compute_team_totals(
        employees_df,
        create_local_df(spark, amount_rows, "employee_key bigint, amount double"),
    )
    assert_rows(
        teams_df,
        [(1, None, 0, 3, 1.0, 5.0), (2, 1, 1, 2, 0.0, 4.0), (3, 2, 2, 1, 4.0, 4.0)],
    )
