"""Check that every job that can be expressed in SQL matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from martwright.plans.cards import duckdb_sql as cards_sql
from martwright.plans.cards import jobs as cards
from martwright.plans.cards import printing
from martwright.plans.claims import duckdb_sql as claims_sql
from martwright.plans.claims import jobs as claims
from martwright.plans.mining import duckdb_sql as mining_sql
from martwright.plans.mining import jobs as mining
from martwright.plans.policies import duckdb_sql as policies_sql
from martwright.plans.policies import jobs as policies
from martwright.plans.sales import duckdb_sql as sales_sql
from martwright.plans.sales import jobs as sales
from martwright.plans.warehouse import duckdb_sql as warehouse_sql
from martwright.plans.warehouse import jobs as warehouse
from martwright.streaming import duckdb_sql as streaming_sql
from martwright.streaming import jobs as streaming
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    sales.sales_features: sales_sql.SALES_FEATURES,
    sales.sales_feature_coverage: sales_sql.SALES_FEATURE_COVERAGE,
    sales.monthly_model_series: sales_sql.MONTHLY_MODEL_SERIES,
    sales.target_mail: sales_sql.TARGET_MAIL,
    sales.basket_orders: sales_sql.BASKET_ORDERS,
    sales.basket_lines: sales_sql.BASKET_LINES,
    sales.mining_views_publish: sales_sql.MINING_TABLE_SIZES,
    sales.sales_totals: sales_sql.SALES_TOTALS,
    sales.sales_totals_incremental: sales_sql.CURRENT_SALES_TOTALS,
    sales.territory_geography: sales_sql.TERRITORY_GEOGRAPHY,
    sales.fiscal_calendar_sales: sales_sql.SALES_BY_FISCAL_DAY,
    sales.fiscal_sales_rollup: sales_sql.FISCAL_SALES_ROLLUP,
    sales.top_models_by_segment: sales_sql.TOP_MODELS_BY_SEGMENT,
    sales.shipping_timeliness: sales_sql.SHIPPING_TIMELINESS,
    sales.customer_cohort_retention: sales_sql.CUSTOMER_COHORT_RETENTION,
    sales.sales_month_restatements: sales_sql.SALES_MONTH_RESTATEMENTS,
    warehouse.warehouse_load: warehouse_sql.WAREHOUSE_LOAD_COUNTS,
    warehouse.sales_fact_load: warehouse_sql.SALES_LOAD_OUTCOMES,
    warehouse.sales_fact_upsert: warehouse_sql.MERGED_SALES,
    warehouse.customer_dimension_load: warehouse_sql.LOADED_CUSTOMER_KEYS,
    warehouse.customer_first_purchase_update: warehouse_sql.FIRST_PURCHASE_CORRECTIONS,
    warehouse.check_primary_key: warehouse_sql.DUPLICATE_LINES,
    warehouse.check_unique_keys: warehouse_sql.UNIQUE_KEY_VIOLATIONS,
    warehouse.check_foreign_keys: warehouse_sql.FOREIGN_KEY_VIOLATIONS,
    warehouse.check_columns: warehouse_sql.CUSTOMER_COLUMN_VIOLATIONS,
    warehouse.sales_product_version_asof: warehouse_sql.OUTDATED_PRODUCT_VERSIONS,
    warehouse.product_version_problems: warehouse_sql.PRODUCT_VERSION_PROBLEMS,
    warehouse.sales_date_functions: warehouse_sql.SALES_DATE_PARTS,
    warehouse.match_case_insensitive: warehouse_sql.DUPLICATE_CUSTOMERS,
    mining.basket_frequent_itemsets: mining_sql.FREQUENT_ITEMSETS,
    mining.basket_association_rules: mining_sql.ASSOCIATION_RULES,
    mining.basket_recommendations: mining_sql.RECOMMENDATIONS,
    mining.basket_transitions: mining_sql.TRANSITIONS,
    mining.model_series_filled: mining_sql.FILLED_MODEL_SERIES,
    cards.policy_book_publish: cards_sql.CERTIFICATE_SUMMARIES,
    cards.id_cards: cards_sql.ID_CARDS,
    cards.id_cards_by_own_version: cards_sql.ID_CARDS_BY_OWN_VERSION,
    cards.card_request_outcomes: cards_sql.CARD_REQUEST_OUTCOMES,
    cards.split_party_lists: cards_sql.PARTY_LIST_ITEMS,
    cards.request_parties: cards_sql.REQUEST_PARTIES,
    cards.insured_roster: cards_sql.INSURED_ROSTER,
    cards.card_member_fields: cards_sql.CARD_MEMBER_FIELDS,
    cards.certificate_terms: cards_sql.CERTIFICATE_TERMS,
    cards.card_policy_fields: cards_sql.CARD_POLICY_FIELDS,
    cards.card_cover_lookups: cards_sql.CARD_COVER_LOOKUPS,
    cards.cover_disagreements: cards_sql.COVER_DISAGREEMENTS,
    cards.agent_card_block: cards_sql.AGENT_CARD_BLOCK,
    policies.stage_typed_members: policies_sql.UNSTAGEABLE_MEMBERS,
    policies.latest_version_insureds: policies_sql.LATEST_VERSION_INSUREDS,
    policies.dependant_primaries: policies_sql.DEPENDANT_PRIMARIES,
    policies.members_in_force: policies_sql.MEMBERS_IN_FORCE,
    policies.policy_version_changes: policies_sql.POLICY_VERSION_CHANGES,
    policies.card_reissue_list: policies_sql.CARD_REISSUE_LIST,
    policies.check_validity_intervals: policies_sql.PERIOD_PROBLEMS,
    policies.check_policy_links: policies_sql.BROKEN_POLICY_LINKS,
    policies.certificate_family_roots: policies_sql.CERTIFICATE_FAMILY_ROOTS,
    claims.claims_missing: claims_sql.CLAIMS_MISSING,
    claims.claims_recover: claims_sql.RECOVERED_NUMBERS,
    claims.claims_backfill: claims_sql.BACKFILLED_CLAIMS,
    claims.claims_repair_outcomes: claims_sql.CLAIMS_REPAIR_OUTCOMES,
    claims.claims_registration_mismatches: claims_sql.REGISTRATION_MISMATCHES,
    claims.case_required_attributes: claims_sql.CASE_REQUIRED_ATTRIBUTES,
    claims.case_optional_attributes: claims_sql.CASE_OPTIONAL_ATTRIBUTES,
    claims.case_related_entities: claims_sql.CASE_RELATED_ENTITIES,
    claims.facility_case_load: claims_sql.FACILITY_CASE_LOAD,
    claims.case_link_groups: claims_sql.CASE_LINK_GROUPS,
    claims.check_case_store: claims_sql.DANGLING_CASE_ROWS,
    streaming.stream_sales_totals: streaming_sql.STREAMED_SALES_TOTALS,
    streaming.stream_model_series: streaming_sql.STREAMED_MODEL_SERIES,
    streaming.stream_id_cards: streaming_sql.STREAMED_ID_CARDS,
    streaming.stream_claims_repair: streaming_sql.STREAMED_CLAIMS,
}

# Physical operators that no job may use: they evaluate all row pairs or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check the plan of every Parquet write, since a job may return only a scan of what it wrote."""
    original_write = DataFrameWriter.parquet

    def check_and_write(self, *args, **kwargs):
        assert_scalable(self._df)
        original_write(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module", params=["sample_dir", "scrambled_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, as each is dominated by single-threaded query planning."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )

    def compare(job):
        result_df = job(spark, data_dir)
        assert assert_matches_sql(result_df, data_dir, SQL_BY_JOB[job]) > 0
        assert_scalable(result_df)

    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(compare, job)
            for job in dict.fromkeys(params["job"] for params in selected_params)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


def test_plan_check_detects_cross_join_inside_job(spark, scrambled_dir, monkeypatch):
    original_agent_blocks = printing.agent_blocks
    monkeypatch.setattr(
        printing,
        "agent_blocks",
        lambda df: original_agent_blocks(df).crossJoin(spark.range(2)),
    )
    with pytest.raises(AssertionError, match="NestedLoop|Cartesian"):
        cards.id_cards(spark, scrambled_dir)
