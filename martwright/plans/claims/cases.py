"""Extract cases, their attributes and their relations from the entity-attribute-value store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lower, rtrim, when

from martwright.functions import alias_columns
from martwright.functions.dates import parse_iso_date, year_month
from martwright.functions.text import normalize_text, matches_code
from martwright.operators.attributes import Attribute, pivot_attributes
from martwright.operators.components import connected_components
from martwright.operators.integrity import with_duplicate_groups
from martwright.operators.joins import skew_join

# The attributes required for a complete case, and those that describe an insured person.
CASE_ATTRIBUTES = ("CLIENT_CODE", "PRODUCT", "APPT_TYPE", "REG_NUMBER", "APPT_DATE")
PERSON_ATTRIBUTES = ("MEMBER_NUMBER", "DOB", "GENDER", "EFFECTIVE_DATES")

APPOINTMENT = "APPOINTMENT"


def is_record_kind(kind: str, *types: str) -> Column:
    """Return a predicate matching store rows of ``kind``, restricted to ``types`` if any are given."""
    matches_kind = matches_code("record_kind", kind)
    return matches_code("type_id", *types) & matches_kind if types else matches_kind


def _pivot_attributes(
    store: DataFrame, key: str, attributes: dict[str, Attribute]
) -> DataFrame:
    return pivot_attributes(store, "source_id", attributes).withColumnRenamed(
        "source_id", key
    )


def required_attributes(store: DataFrame) -> DataFrame:
    """Return one row per complete case and combination of its ``CASE_ATTRIBUTES`` values."""
    attribute_filters = {
        name.lower(): is_record_kind("case_prop", name) for name in CASE_ATTRIBUTES
    }
    row_filters = {"case_tag": is_record_kind("case"), **attribute_filters}
    attributes = {
        name: Attribute(condition, "pak_value")
        for name, condition in row_filters.items()
    }
    return _pivot_attributes(store, "case_id", attributes)


def get_optional_attributes(store: DataFrame) -> DataFrame:
    """Return each case that has an insured, with its location and the insured's attributes if present."""
    case_attributes = {
        "case_tag": Attribute(is_record_kind("case"), "pak_value"),
        "entity_id": Attribute(is_record_kind("relation", "INSURED"), "entity_id"),
        "appt_location": Attribute(
            is_record_kind("case_prop", "APPT_LOCATION"), "pak_value", False
        ),
    }
    person_attributes = {
        name.lower(): Attribute(
            is_record_kind("entity_prop", name), "pak_value", required=False
        )
        for name in PERSON_ATTRIBUTES
    }
    id_attribute = {"insured_id": Attribute(is_record_kind("entity"), "source_id")}
    cases = _pivot_attributes(store, "case_id", case_attributes)
    people = _pivot_attributes(
        store, "entity_id", {**id_attribute, **person_attributes}
    )
    return skew_join(cases, people, ["entity_id"], "left").select(
        "case_id", "insured_id", "appt_location", *person_attributes
    )


def get_related_entities(store: DataFrame) -> DataFrame:
    """Return each case that has an insured relation, with its insured, facility and physician if they exist."""
    roles = {"INSURED": True, "FACILITY": False, "PHYSICIAN": False}
    attributes = {"case_tag": Attribute(is_record_kind("case"), "pak_value")} | {
        f"{role.lower()}_id": Attribute(
            is_record_kind("relation", role), "entity_id", required
        )
        for role, required in roles.items()
    }
    cases = _pivot_attributes(store, "case_id", attributes)
    entities = store.filter(is_record_kind("entity"))
    for name in list(attributes)[1:]:
        entity_ids = entities.selectExpr(
            f"source_id AS {name}", "source_id AS found_id"
        )
        cases = skew_join(cases, entity_ids, [name], "left")
        cases = cases.drop(name).withColumnRenamed("found_id", name)
    return cases.select("case_id", *attributes)


def aggregate_facility_caseload(store: DataFrame) -> DataFrame:
    """Count distinct appointment cases, insureds and physicians per facility and appointment month."""
    is_appointment = is_record_kind("case", APPOINTMENT)
    is_date = is_record_kind("case_prop", "APPT_DATE")
    appointments = (
        store.filter(is_appointment | is_date)
        .groupBy("source_id")
        .agg(
            *alias_columns(
                is_case=F.max(is_appointment),
                appt_month=year_month(
                    F.min(when(is_date, parse_iso_date("pak_value")))
                ),
            )
        )
        .filter("is_case")
    )
    facilities = store.filter(
        is_record_kind("relation", "FACILITY") & col("entity_id").isNotNull()
    )
    facilities = facilities.selectExpr(
        "source_id", "entity_id AS facility_id"
    ).distinct()
    # Include the case itself as a participant, so all three counts come from a single join.
    participants = store.filter(
        is_appointment | is_record_kind("relation", "INSURED", "PHYSICIAN")
    ).select(
        "source_id",
        *alias_columns(
            role=normalize_text("type_id"),
            participant=when(is_appointment, col("source_id")).otherwise(
                col("entity_id")
            ),
        ),
    )
    visits = skew_join(facilities, appointments, ["source_id"])
    count_roles = {
        "case_count": APPOINTMENT,
        "insured_count": "INSURED",
        "physician_count": "PHYSICIAN",
    }
    return (
        skew_join(visits, participants.dropna().distinct(), ["source_id"])
        .select("facility_id", "appt_month", "role", "participant")
        .distinct()
        .groupBy("facility_id", "appt_month")
        .agg(
            *(
                count_if(col("role") == role).alias(name)
                for name, role in count_roles.items()
            )
        )
    )


def find_linked_case_groups(store: DataFrame) -> DataFrame:
    """Group cases connected by shared insureds, returning each with its group's lowest case ID and size.

    To avoid a self-join on cases, each case is mapped to its lowest insured ID as a graph node. Only
    the few cases with multiple insureds contribute edges, which connect those insureds.
    """
    is_insured = is_record_kind("relation", "INSURED") & col("entity_id").isNotNull()
    insured_id = when(is_insured, col("entity_id"))
    cases = (
        store.filter(is_record_kind("case") | is_insured)
        .groupBy("source_id")
        .agg(
            *alias_columns(
                is_case=F.max(is_record_kind("case")),
                node=F.min(insured_id),
                last=F.max(insured_id),
            )
        )
        .filter("is_case")
    )
    edges = skew_join(
        store.filter(is_insured), cases.filter("node < last"), ["source_id"]
    )
    components = connected_components(edges.selectExpr("node AS a", "entity_id AS b"))
    grouped = with_duplicate_groups(
        skew_join(cases, components, ["node"], "left"),
        "source_id",
        [coalesce("component", "node"), when(col("node").isNull(), col("source_id"))],
        min_size=1,
    )
    return grouped.selectExpr(
        "source_id AS case_id", "group_key AS group_id", "group_size"
    )


def find_dangling_references(store: DataFrame) -> DataFrame:
    """Return each missing case or entity with counts of the store rows that reference it.

    Each row is unpivoted into the records it defines or references, so one aggregation finds them all.
    """
    kind = lower(rtrim("record_kind")).alias("kind")
    references = store.select(kind, "source_id", "entity_id").selectExpr(
        """stack(2,
            CASE WHEN kind IN ('case', 'case_prop', 'relation') THEN 'case'
                 WHEN kind IN ('entity', 'entity_prop') THEN 'entity' END, source_id,
            IF(kind = 'relation', 'entity', NULL), entity_id
        ) AS (missing_kind, missing_id)""",
        "kind",
    )
    reference_counts = references.dropna().groupBy("missing_kind", "missing_id")
    reference_counts = reference_counts.agg(
        expr("max(kind = missing_kind) AS is_present"),
        expr("count_if(kind IN ('case_prop', 'entity_prop')) AS attribute_rows"),
        expr("count_if(kind = 'relation') AS relation_rows"),
    )
    return reference_counts.filter("NOT is_present").drop("is_present")
