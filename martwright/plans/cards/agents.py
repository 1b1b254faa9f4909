"""Build the agent contact block of a card from the agent's nested contact records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, explode_outer, lit

from martwright.functions import alias_columns
from martwright.functions.lists import select_distinct_fields, min_by_where
from martwright.functions.text import matches_code

# Usage codes of the contact records that are printed.
MARKETING_CODE = "MKTG"
BUSINESS_CODE = "BIZNIS"


def _is_business(record: Column, type_code: str) -> Column:
    return matches_code(record.type_code, type_code) & matches_code(
        record.usage_code, BUSINESS_CODE
    )


def _is_primary_business_contact(record: Column, type_code: str) -> Column:
    return record.is_active & record.is_primary & _is_business(record, type_code)


def agent_blocks(agents: DataFrame) -> DataFrame:
    """Return one row per agent and distinct combination of marketing address, phone and fax.

    When there are multiple emails or URLs, non-primary records take precedence over primary ones.
    The URL must be active, but the email need not be. No shuffle is required.
    """
    addresses = select_distinct_fields(
        "addresses",
        lambda address: matches_code(address.usage_code, MARKETING_CODE),
        agent_address_line1="line1",
        agent_address_line2="line2",
        agent_address_city="city",
        agent_address_state="state_desc",
        agent_address_country="country_desc",
        agent_address_postal_code="postal_code",
    )
    phones = select_distinct_fields(
        "phones",
        lambda phone: _is_primary_business_contact(phone, "PHONE"),
        agent_phone="phone_number",
        agent_phone_extension="extension",
    )
    faxes = select_distinct_fields(
        "phones",
        lambda fax: _is_primary_business_contact(fax, "FAX"),
        agent_fax="phone_number",
    )
    econtact_filters = {
        "agent_email": lambda contact: _is_business(contact, "EMAIL"),
        "agent_url": lambda contact: contact.is_active & _is_business(contact, "URL"),
    }
    econtact_cols = {
        name: min_by_where(
            "econtacts", "econtact", predicate, rank=lambda contact: contact.is_primary
        )
        for name, predicate in econtact_filters.items()
    }
    blocks = agents.select(
        "agent_id",
        *alias_columns(
            agent_name=coalesce("contact_name", "agent_name", lit("")),
            address=addresses,
            phone=phones,
            fax=faxes,
            **econtact_cols,
        ),
    )
    for array_col in ("address", "phone", "fax"):
        blocks = blocks.withColumn(array_col, explode_outer(array_col))
    return blocks.select(
        "agent_id",
        "agent_name",
        "address.*",
        "phone.agent_phone",
        "fax.agent_fax",
        *econtact_cols,
        "phone.agent_phone_extension",
    )
