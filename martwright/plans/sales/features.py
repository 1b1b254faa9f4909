"""The sales feature base and the four data mining tables derived from it."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from martwright.functions import MONEY_TOTAL_TYPE, alias_columns
from martwright.functions.dates import DateKey, age_in_years
from martwright.functions.text import abbreviate, normalize_text, matches_code, recode
from martwright.operators.joins import skew_join
from martwright.plans.sales.fiscal import JULY_FISCAL_YEARS, FiscalYears
from martwright.sources.catalog import CUSTOMERS, PRODUCTS, SALES, TERRITORIES
from martwright.sources.tables import read_tables

# Default parameters for the mining tables.
AS_OF = date(2018, 2, 28)
BASKET_FISCAL_YEAR = 2008
TARGET_CATEGORY = "Bikes"

# Inclusive yearly income bounds for the Moderate income group.
MODERATE_INCOME = (40_000, 60_000)

# The series code of each bike model. A retired model shares its successor's code.
MODEL_CODES = (
    ("Mountain-100", "M200"),
    ("Mountain-200", "M200"),
    ("Road-150", "R250"),
    ("Road-250", "R250"),
    ("Road-650", "R750"),
    ("Road-750", "R750"),
    ("Touring-1000", "T1000"),
)

# Day of the month used as the reporting date for monthly figures.
REPORTING_DAY = 25

# Customer dimension columns that hold geographic rather than demographic attributes.
GEOGRAPHY_COLUMNS = (
    "city",
    "state_province_code",
    "state_province_name",
    "country_region_code",
    "country_region_name",
    "postal_code",
    "sales_territory_key",
)

# Fact table columns required to build the feature base.
FEATURE_INPUTS = (
    "sales_order_number",
    "sales_order_line_number",
    "product_key",
    "order_date_key",
    "customer_key",
    "order_quantity",
    "extended_amount",
)

ModelCodes = Mapping[str, str | None] | Iterable[tuple[str, str | None]]


class Warehouse(NamedTuple):
    """The sales fact table, its three dimensions and the fiscal year definition used for reporting."""

    sales: DataFrame
    products: DataFrame
    customers: DataFrame
    territories: DataFrame
    fiscal: FiscalYears = JULY_FISCAL_YEARS

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, fiscal: FiscalYears = JULY_FISCAL_YEARS
    ) -> Warehouse:
        return cls(
            *read_tables(spark, data_dir, SALES, PRODUCTS, CUSTOMERS, TERRITORIES),
            fiscal,
        )

    def regions(self) -> DataFrame:
        return self.territories.selectExpr(
            "sales_territory_key", "sales_territory_group AS region"
        )

    def customers_with_region(self, how: str = "inner") -> DataFrame:
        """Join customers to their home ``region``, which may differ from the region of a sale."""
        return self.customers.join(self.regions(), "sales_territory_key", how)


def income_group(yearly_income: Column) -> Column:
    """Bucket yearly income into Low, Moderate or High. Null income maps to Moderate."""
    low, high = MODERATE_INCOME
    return (
        when(yearly_income < low, "Low")
        .when(yearly_income > high, "High")
        .otherwise("Moderate")
    )


def get_product_lines(warehouse: Warehouse) -> DataFrame:
    """Join sales rows with a valid order date to categorised products, adding category and model names."""
    products = warehouse.products.filter("category_name IS NOT NULL").selectExpr(
        "product_key",
        "category_name",
        "subcategory_name",
        "coalesce(model_name, english_product_name) AS model",
    )
    return warehouse.sales.filter(DateKey("order_date_key").is_real).join(
        products, "product_key"
    )


def get_qualifying_lines(warehouse: Warehouse, as_of: date | str = AS_OF) -> DataFrame:
    """Return product lines for customers with a known territory, adding customer and calendar features.

    Duplicates and all revisions are retained. The product and territory dimensions are small, so only
    the customer join requires a shuffle at scale.
    """
    customers = warehouse.customers.select(
        "customer_key",
        *alias_columns(
            home_territory="sales_territory_key",
            age=age_in_years("birth_date", as_of),
            income_group=income_group(col("yearly_income")),
        ),
    )
    regions = warehouse.regions().withColumnRenamed(
        "sales_territory_key", "home_territory"
    )
    lines = skew_join(get_product_lines(warehouse), customers, ["customer_key"])
    order_date = DateKey("order_date_key")
    lines = warehouse.fiscal.of_orders(lines.join(regions, "home_territory"))
    return lines.withColumns(
        {"calendar_year": order_date.year, "month": order_date.month}
    )


def build_feature_base(
    warehouse: Warehouse,
    as_of: date | str = AS_OF,
    fiscal_year: int | str | None = None,
) -> DataFrame:
    """Build one feature row per qualifying line, optionally scanning only one fiscal year of sales."""
    if fiscal_year is not None:
        warehouse = warehouse._replace(
            sales=warehouse.fiscal.around(warehouse.sales, fiscal_year)
        )
    return get_qualifying_lines(warehouse, as_of).selectExpr(
        "category_name",
        "model",
        "customer_key",
        "region",
        "age",
        "income_group",
        "calendar_year",
        "fiscal_year",
        "month",
        "sales_order_number AS order_number",
        "sales_order_line_number AS line_number",
        "order_quantity AS quantity",
        "extended_amount AS amount",
    )


def model_series(
    features: DataFrame, model_codes: ModelCodes = MODEL_CODES
) -> DataFrame:
    """Sum monthly quantity and amount per model code and region.

    Rows with a null region are grouped together regardless of code. A model mapped to None uses the
    first character and last three characters of its name as its code.
    """
    model_codes = dict(model_codes)
    code = coalesce(
        recode("model", model_codes), abbreviate(normalize_text("model"), 1, 3)
    )
    model_region = concat(code, lit(" "), "region")
    return (
        features.filter(matches_code("model", *model_codes))
        .groupBy(model_region.alias("model_region"), "calendar_year", "month")
        .agg(
            *alias_columns(
                quantity=F.sum("quantity"),
                amount=F.sum("amount").cast(MONEY_TOTAL_TYPE),
            )
        )
        .selectExpr(
            "model_region",
            "calendar_year * 100 + month AS time_index",
            "quantity",
            "amount",
            "calendar_year",
            "month",
            f"make_timestamp_ntz(calendar_year, month, {REPORTING_DAY}, 0, 0, 0) AS reporting_date",
        )
    )


def compute_buyer_flags(lines: DataFrame, category: str = TARGET_CATEGORY) -> DataFrame:
    """Return one row per customer, with ``bike_buyer`` set to 1 if any of their lines match ``category``."""
    buyer_flag = F.max(matches_code("category_name", category).cast("int"))
    return lines.groupBy("customer_key").agg(buyer_flag.alias("bike_buyer"))


def build_mailing_table(
    warehouse: Warehouse, buyer_flags: DataFrame, as_of: date | str = AS_OF
) -> DataFrame:
    """Join buyer flags to the demographics, region and age of customers with a known territory."""
    demographic_columns = [
        name for name in warehouse.customers.columns if name not in GEOGRAPHY_COLUMNS
    ]
    age = age_in_years("birth_date", as_of).alias("age")
    customers_with_flags = warehouse.customers_with_region().join(
        buyer_flags, "customer_key"
    )
    return customers_with_flags.select(
        *demographic_columns, "region", age, "bike_buyer"
    )


def get_order_cases(features: DataFrame, fiscal_year: int | str) -> DataFrame:
    """Return a fiscal year's orders. An order whose revisions reference two customers appears twice."""
    year_features = features.filter(col("fiscal_year") == int(fiscal_year))
    return year_features.select(
        "order_number", "customer_key", "region", "income_group"
    ).distinct()


def get_order_lines(features: DataFrame, fiscal_year: int | str) -> DataFrame:
    """Return the line items for the orders returned by ``get_order_cases``."""
    year_features = features.filter(col("fiscal_year") == int(fiscal_year))
    return year_features.select("order_number", "line_number", "model")
