import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from martwright.plans.mining import duckdb_sql, jobs
from martwright.plans.mining.buyers import get_labelled_customers
from martwright.plans.sales.duckdb_sql import BASKET_LINES, TARGET_MAIL
from martwright.plans.sales.features import AS_OF, Warehouse
from martwright.sources.catalog import CUSTOMERS, PRODUCTS, SALES, TERRITORIES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_rows,
    run_sql,
    stored,
    write_tables,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def realistic_dir(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(params=["sf0.01", "sf0.1", "scrambled"])
def any_dir(request, data_root, scrambled_dir):
    return (
        scrambled_dir
        if request.param == "scrambled"
        else str(data_root / request.param)
    )


def copy_warehouse_with_sales(target_dir, data_dir, get_overrides):
    """Copy the warehouse, updating each sales row with the values from ``get_overrides(row)``."""
    tables = {
        table: read_rows(data_dir, table)
        for table in (SALES, PRODUCTS, CUSTOMERS, TERRITORIES)
    }
    tables[SALES] = [row | get_overrides(row) for row in tables[SALES]]
    return write_tables(target_dir, tables)


def test_orders_are_assigned_to_most_likely_cluster(spark, any_dir, output_dir):
    sequences = run_sql(
        any_dir,
        f"""SELECT order_number, list(name ORDER BY line_number, name)
            FROM (SELECT DISTINCT order_number, line_number, upper(rtrim(model, ' ')) AS name
                  FROM ({BASKET_LINES})) GROUP BY ALL""",
    ).fetchall()
    result = jobs.basket_sequence_clusters(spark, any_dir, output_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (n, len(models)) for n, models in sequences
    )
    cluster_by_order = {row.order_number: row.cluster_id for row in result}
    orders = [
        (cluster_by_order[number], tuple(zip([None, *models], models)))
        for number, models in sequences
    ]
    sizes = Counter(cluster_by_order.values())
    transition_counts = Counter(
        (c, t) for c, transitions in orders for t in transitions
    )
    state_counts = Counter((c, t[0]) for c, transitions in orders for t in transitions)

    def score(c, transitions):
        return sizes[c] * math.prod(
            transition_counts[c, t] / (state_counts[c, t[0]] or 1) for t in transitions
        )

    best_fit_count = sum(
        score(assigned, seq) >= max(score(c, seq) for c in sizes)
        for assigned, seq in orders
    )
    assert best_fit_count >= 0.95 * len(orders)
    assert set(sizes) == {0, 1, 2, 3} and min(sizes.values()) >= 0.02 * len(orders)
    assert len(set(orders)) == len({transitions for _, transitions in orders})
    assert_rows(
        jobs.basket_sequence_clusters(spark, any_dir, output_dir, refit=False), result
    )


def test_buyer_model_meets_holdout_auc_and_reports_metrics(
    spark, realistic_dir, output_dir
):
    scored_df = jobs.bike_buyer_model(spark, realistic_dir, output_dir)
    labels_sql = f"SELECT customer_key, customer_key % 5 = 0 AS is_holdout, bike_buyer FROM ({TARGET_MAIL})"
    assert_matches_sql(
        scored_df.drop("probability", "predicted"), realistic_dir, labels_sql
    )
    holdout = scored_df.filter("is_holdout").toPandas()
    pos_scores, neg_scores = (
        holdout.probability[holdout.bike_buyer == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc >= 0.68
    metrics = stored(spark, output_dir, "buyer_model_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.001)
    assert metrics.accuracy == pytest.approx(
        (holdout.predicted == holdout.bike_buyer).mean()
    )


def test_holdout_labels_do_not_leak_into_training(
    spark, scrambled_dir, tmp_path, output_dir
):
    products = read_rows(scrambled_dir, PRODUCTS)
    bike = {
        "product_key": next(
            p["product_key"] for p in products if p["category_name"] == "Bikes"
        )
    }
    modified_dir = copy_warehouse_with_sales(
        tmp_path, scrambled_dir, lambda row: {} if row["customer_key"] % 5 else bike
    )
    weights = []
    for input_dir in (scrambled_dir, modified_dir):
        scored_df = jobs.bike_buyer_model(spark, input_dir, output_dir)
        assert all(0 < row.probability < 1 for row in scored_df.collect())
        weights.append(dict(stored(spark, output_dir, "buyer_model").collect()))
    assert weights[0] == pytest.approx(weights[1], abs=1e-6)


def test_mailing_list_selects_top_quintile_of_prospects(spark, data_dir, output_dir):
    result_df = jobs.prospect_mailing_list(spark, data_dir, output_dir)
    prospects_sql = "SELECT customer_key FROM dim_customer EXCEPT SELECT customer_key FROM fact_internet_sales"
    assert_matches_sql(result_df.select("customer_key"), data_dir, prospects_sql)
    ranked = sorted(
        result_df.collect(), key=lambda row: (-row.probability, row.customer_key)
    )
    selected = ranked[: math.ceil(len(ranked) / 5)]
    assert [row.mail_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row for row in ranked if row.is_selected] == selected
    assert ranked[0].probability > ranked[-1].probability
    mailing_list_df = stored(spark, output_dir, "mailing_list")
    assert {"last_name", "address_line1"} < set(mailing_list_df.columns)
    assert_rows(mailing_list_df.select(*result_df.columns), selected)
    assert_rows(
        jobs.prospect_mailing_list(spark, data_dir, output_dir, refit=False), ranked
    )
    if len(ranked) >= 100:
        (base_rate,) = run_sql(
            data_dir, f"SELECT avg(bike_buyer) FROM ({TARGET_MAIL})"
        ).fetchone()
        assert np.mean([row.probability for row in ranked]) == pytest.approx(
            base_rate, abs=0.1
        )


def test_rules_cover_each_customer_once_and_attribute_counts_are_exact(
    spark, sample_dir
):
    rows = sorted(
        jobs.bike_buyer_drivers(spark, sample_dir).collect(), key=lambda row: row.rank
    )
    rules, attributes = (
        [row for row in rows if row.kind == kind] for kind in ("rule", "attribute")
    )
    counts_sql = f"SELECT count(*), sum(bike_buyer) FROM ({TARGET_MAIL})"
    rule_totals = (
        sum(row.customers for row in rules),
        sum(row.buyers for row in rules),
    )
    assert rule_totals == run_sql(sample_dir, counts_sql).fetchone()
    assert rules[0].lift > 1.3 and rules[-1].lift < 0.5
    assert [row.attribute for row in attributes[:2]] == ["cars", "commute"]
    multi_car_counts = run_sql(
        sample_dir, f"{counts_sql} WHERE number_cars_owned BETWEEN 2 AND 255"
    ).fetchone()
    assert attributes[0][3:6] == ("cars >= 2", *multi_car_counts)


def test_rule_counts_match_customers_satisfying_condition(spark, scrambled_dir):
    customers = get_labelled_customers(
        Warehouse.read(spark, scrambled_dir), AS_OF
    ).collect()

    def matches_condition(traits, condition):
        terms = condition.split(" and ")
        return all(
            (term.removeprefix("not ") in traits) != term.startswith("not ")
            for term in terms
        )

    drivers = jobs.bike_buyer_drivers(spark, scrambled_dir).collect()
    assert {row.kind for row in drivers} == {"rule", "attribute"}
    for row in drivers:
        labels = [
            c.bike_buyer
            for c in customers
            if matches_condition(c.traits, row.condition)
        ]
        assert (row.customers, row.buyers) == (len(labels), sum(labels))


def standardize_features(customers):
    def extract_features(row):
        counts = (
            row[name]
            for name in (
                "total_children",
                "number_children_at_home",
                "number_cars_owned",
            )
        )
        counts = (count if count in range(256) else None for count in counts)
        return [
            row["birth_date"] and 2018 - row["birth_date"].year,
            row["yearly_income"],
            *counts,
        ]

    features = np.array([extract_features(row) for row in customers], dtype=float)
    centred = np.nan_to_num(features - np.nanmean(features, axis=0))
    return centred / centred.std(axis=0)


def test_segments_halve_variance_and_report_distance_to_centroid(
    spark, any_dir, output_dir
):
    customers = sorted(
        read_rows(any_dir, CUSTOMERS), key=lambda row: row["customer_key"]
    )
    features = standardize_features(customers)
    result = (
        jobs.customer_segments(spark, any_dir, output_dir)
        .orderBy("customer_key")
        .toPandas()
    )
    centroids = np.array(
        [features[result.segment_id == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(features - centroids[result.segment_id], axis=1)
    assert result.distance.to_numpy() == pytest.approx(distances)
    assert (distances**2).sum() <= (features**2).sum() / 2
    profiles_df = stored(spark, output_dir, "segment_profiles").select(
        "segment_id", "customers"
    )
    assert_rows(profiles_df, Counter(result.segment_id.tolist()).items())


def test_constant_and_null_features_do_not_affect_distance(spark, tmp_path):
    identical_customers = [
        {"customer_key": key, "yearly_income": Decimal("0.1")} for key in range(7)
    ]
    data_dir = write_tables(
        tmp_path, {CUSTOMERS: [*identical_customers, {"customer_key": 7}]}
    )
    assert_rows(
        jobs.customer_segments(spark, data_dir), [(key, 0, 0.0) for key in range(8)]
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, realistic_dir, output_dir):
    result = jobs.model_series_forecast(spark, realistic_dir, output_dir).collect()
    series = {
        row[:2]: row
        for row in run_sql(realistic_dir, duckdb_sql.FILLED_MODEL_SERIES).fetchall()
    }
    assert len(result) == 12 * len({name for name, _ in series})
    assert all((row.actual_quantity is None) == (row.horizon > 6) for row in result)
    holdout = [row for row in result if row.horizon <= 6]
    assert all(row.actual_quantity == series[row[:2]][2] for row in holdout)
    forecast_error = sum(
        abs(row.forecast_quantity - row.actual_quantity) for row in holdout
    )
    baseline_error = sum(
        abs(series[row[:2]][-1] - row.actual_quantity) for row in holdout
    )
    assert forecast_error < baseline_error
    metrics = (
        stored(spark, output_dir, "forecast_backtest")
        .filter("model_region IS NULL")
        .first()
    )
    assert metrics[2:] == pytest.approx((forecast_error, baseline_error))


def test_holdout_months_do_not_leak_into_forecasts(spark, scrambled_dir, tmp_path):
    modified_dir = copy_warehouse_with_sales(
        tmp_path,
        scrambled_dir,
        lambda row: {"order_quantity": 99} if row["order_date_key"] > 20080200 else {},
    )
    before_df, after_df = (
        jobs.model_series_forecast(spark, input_dir).drop("actual_quantity")
        for input_dir in (scrambled_dir, modified_dir)
    )
    assert before_df.count() and all(
        0 <= value < math.inf for row in before_df.collect() for value in row[3:]
    )
    assert_rows(after_df, before_df.collect())


@pytest.mark.parametrize(
    "job",
    [
        jobs.basket_association_rules,
        jobs.basket_sequence_clusters,
        jobs.bike_buyer_model,
        jobs.bike_buyer_drivers,
        jobs.customer_segments,
        jobs.model_series_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert_rows(job(spark, empty_dir), [])
