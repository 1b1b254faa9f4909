"""Entry points for the mining jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martwright.functions.dates import as_date
from martwright.operators.markov import MarkovMixture, fit_markov_mixture
from martwright.plans.mining import baskets, buyers, forecasts
from martwright.plans.mining.buyers import BuyerModel
from martwright.plans.mining.explanation import explain_buyers
from martwright.plans.mining.segments import segment_customers
from martwright.plans.sales.features import (
    AS_OF,
    BASKET_FISCAL_YEAR,
    Warehouse,
    build_feature_base,
    model_series,
)
from martwright.plans.sales.fiscal import JULY_FISCAL_YEARS, FiscalYears
from martwright.sources.catalog import CUSTOMERS
from martwright.sources.published import OutputFolder
from martwright.sources.scratch import materialize
from martwright.sources.tables import create_local_df

# Minimum basket count and support for an itemset to be considered frequent.
MIN_BASKETS = 3
MIN_SUPPORT = 0.002

MAILING_LABEL_COLUMNS = (
    "title",
    "first_name",
    "last_name",
    "address_line1",
    "address_line2",
    "postal_code",
    "city",
    "state_province_name",
    "country_region_name",
)


def basket_frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    fiscal_year: int | str = BASKET_FISCAL_YEAR,
    min_baskets: int = MIN_BASKETS,
    min_support: float = MIN_SUPPORT,
    fiscal: FiscalYears = JULY_FISCAL_YEARS,
) -> DataFrame:
    """Find frequent itemsets of up to three models bought in the same order."""
    lines = baskets.get_model_lines(
        Warehouse.read(spark, data_dir, fiscal), fiscal_year
    )
    return baskets.find_frequent_model_sets(lines, min_baskets, min_support)


def basket_association_rules(
    spark: SparkSession,
    data_dir: str,
    fiscal_year: int | str = BASKET_FISCAL_YEAR,
    min_baskets: int = MIN_BASKETS,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = 0.25,
    fiscal: FiscalYears = JULY_FISCAL_YEARS,
) -> DataFrame:
    """Mine association rules with one or two antecedent models and a single consequent."""
    lines = baskets.get_model_lines(
        Warehouse.read(spark, data_dir, fiscal), fiscal_year
    )
    return baskets.mine_association_rules(
        lines, min_baskets, min_support, min_confidence
    )


def basket_recommendations(
    spark: SparkSession,
    data_dir: str,
    fiscal_year: int | str = BASKET_FISCAL_YEAR,
    min_baskets: int = MIN_BASKETS,
    count: int = 3,
    fiscal: FiscalYears = JULY_FISCAL_YEARS,
) -> DataFrame:
    """Recommend models frequently bought together with those each customer has purchased."""
    lines = baskets.get_model_lines(
        Warehouse.read(spark, data_dir, fiscal), fiscal_year
    )
    return baskets.recommend_models(lines, min_baskets, count)


def basket_transitions(
    spark: SparkSession,
    data_dir: str,
    fiscal_year: int | str = BASKET_FISCAL_YEAR,
    fiscal: FiscalYears = JULY_FISCAL_YEARS,
) -> DataFrame:
    """Count transitions between consecutive models within orders, for sequence mining."""
    return baskets.count_model_transitions(
        baskets.get_model_lines(Warehouse.read(spark, data_dir, fiscal), fiscal_year)
    )


def basket_sequence_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fiscal_year: int | str = BASKET_FISCAL_YEAR,
    clusters: int = 4,
    refit: bool = True,
    fiscal: FiscalYears = JULY_FISCAL_YEARS,
) -> DataFrame:
    """Cluster a fiscal year's orders by the sequence in which their product models were added.

    The fitted Markov mixture is saved as ``sequence_model``. Set ``refit=False`` to assign new
    orders to clusters using the saved model.
    """
    lines = baskets.get_model_lines(
        Warehouse.read(spark, data_dir, fiscal), fiscal_year
    )
    transitions = materialize(baskets.get_order_transitions(lines))
    model_table = OutputFolder(spark, output_dir).table("sequence_model")
    if refit:
        model = fit_markov_mixture(transitions, "order_number", clusters)
        model_table.replace(model.to_table(spark))
    else:
        model = MarkovMixture.from_table(model_table.read())
    return model.assign(transitions, "order_number")


def bike_buyer_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | str = AS_OF,
) -> DataFrame:
    """Train the bike buyer classifier on demographics and score every customer with a purchase.

    Customer keys divisible by 5 form the holdout set. The model is saved as ``buyer_model`` and its
    holdout metrics as ``buyer_model_quality``.
    """
    labelled = buyers.get_labelled_customers(
        Warehouse.read(spark, data_dir), as_of
    ).selectExpr(
        "customer_key", "customer_key % 5 = 0 AS is_holdout", "bike_buyer", "traits"
    )
    model = BuyerModel.fit(labelled.filter("NOT is_holdout"))
    scored = model.score(labelled)
    metrics = buyers.quality(scored.filter("is_holdout"))
    OutputFolder(spark, output_dir).publish_all(
        buyer_model=model.to_table(spark),
        buyer_model_quality=create_local_df(spark, [metrics], buyers.METRICS_DDL),
    )
    return scored.withColumn("predicted", expr("int(probability >= 0.5)"))


def prospect_mailing_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | str = AS_OF,
    one_in: int = 5,
    refit: bool = True,
) -> DataFrame:
    """Rank customers with no purchases by their probability of buying a bike.

    Scores come from the saved ``buyer_model``, which is first retrained on all labelled customers
    unless ``refit=False``. The top ``1 / one_in`` are written to ``mailing_list`` with name and address.
    """
    output = OutputFolder(spark, output_dir)
    warehouse = Warehouse.read(spark, data_dir)
    model_table = output.table("buyer_model")
    if refit:
        model_table.replace(
            BuyerModel.fit(buyers.get_labelled_customers(warehouse, as_of)).to_table(
                spark
            )
        )
    scored = BuyerModel.from_table(model_table.read()).score(
        buyers.get_prospects(warehouse, as_of)
    )
    ranked = buyers.rank_for_mailing(scored, one_in)
    mailing_labels = warehouse.customers.select("customer_key", *MAILING_LABEL_COLUMNS)
    output.publish(
        "mailing_list",
        ranked.filter("is_selected").join(mailing_labels, "customer_key"),
    )
    return ranked


def bike_buyer_drivers(
    spark: SparkSession, data_dir: str, as_of: date | str = AS_OF, depth: int = 3
) -> DataFrame:
    """Return the decision rules and ranked attributes that distinguish bike buyers from others."""
    return explain_buyers(
        buyers.get_labelled_customers(Warehouse.read(spark, data_dir), as_of), depth
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | str = AS_OF,
    count: int = 8,
) -> DataFrame:
    """Cluster customers into demographic segments and write the profiles to ``segment_profiles``."""
    segmentation = segment_customers(
        CUSTOMERS.read(spark, data_dir), count, as_date(as_of).year
    )
    OutputFolder(spark, output_dir).publish("segment_profiles", segmentation.segments)
    return segmentation.customers


def model_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the monthly model series and add a moving average and a 12-month lag."""
    return forecasts.fill_series_gaps(
        model_series(build_feature_base(Warehouse.read(spark, data_dir)))
    )


def model_series_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_back: int = 6,
    horizon: int = 12,
) -> DataFrame:
    """Forecast monthly quantity and amount for each bike model and region.

    The last ``held_back`` months are excluded from training and also forecast. Writes the results to
    ``forecasts``, and the forecast and seasonal naive baseline errors to ``forecast_backtest``.
    """
    output = OutputFolder(spark, output_dir)
    series = model_series(build_feature_base(Warehouse.read(spark, data_dir)))
    published = output.publish(
        "forecasts", forecasts.backtest_forecasts(series, held_back, horizon)
    )
    output.publish("forecast_backtest", forecasts.compute_backtest_errors(published))
    return published.drop("quantity_year_ago")
