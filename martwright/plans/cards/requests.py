"""Validate card requests and resolve the parties they refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, posexplode

from martwright.functions.lists import parse_integer_list, is_invalid_integer_list
from martwright.functions.text import first_matching_name, normalize_text
from martwright.operators.joins import skew_join
from martwright.plans.policies.book import CERTIFICATE_KEY, IS_INSURED


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its ``certificate_number`` and a ``reason`` if it is invalid."""
    reason = first_matching_name(
        {
            "no_certificate": col(CERTIFICATE_KEY).isNull(),
            "bad_list": is_invalid_integer_list("party_id_list"),
        }
    )
    normalized = requests.select(
        "request_id", normalize_text("cert_nbr").alias(CERTIFICATE_KEY), "party_id_list"
    )
    return normalized.distinct().withColumn("reason", reason)


def explode_party_lists(requests: DataFrame) -> DataFrame:
    """Explode each well-formed party list into one row per item, numbered from 1."""
    party_lists = requests.select("request_id", "party_id_list").dropna().distinct()
    items = party_lists.select(
        "request_id", posexplode(parse_integer_list("party_id_list"))
    )
    return items.selectExpr("request_id", "pos + 1 AS item_number", "col AS val")


def find_invalid_party_lists(requests: DataFrame) -> DataFrame:
    """Return the requests whose party list contains a non-integer item."""
    return requests.filter(is_invalid_integer_list("party_id_list")).distinct()


def resolve_requested_parties(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct parties of each request that passed validation.

    A request without a party list defaults to everyone who was ever an insured on the certificate,
    which excludes dependants.
    """
    valid_requests = requests.filter("reason IS NULL")
    explicit_parties = valid_requests.withColumn(
        "party_id", explode(array_distinct(parse_integer_list("party_id_list")))
    )
    insureds = (
        members.filter(IS_INSURED)
        .select(CERTIFICATE_KEY, "party_id")
        .dropna()
        .distinct()
    )
    default_parties = skew_join(
        valid_requests.filter("party_id_list IS NULL"), insureds, [CERTIFICATE_KEY]
    )
    return explicit_parties.unionByName(default_parties).select(
        "request_id", CERTIFICATE_KEY, "party_id"
    )
