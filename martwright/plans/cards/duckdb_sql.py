"""DuckDB reference queries for the card jobs, enumerating all candidate rows that the jobs avoid building."""

from martwright.plans.cards.printing import CARD_FIELDS
from martwright.plans.policies.duckdb_sql import (
    LATEST_VERSION_INSUREDS,
    MEMBERS,
    PRODUCTS,
    VERSIONS,
)


def _card_date_sql(date_expr: str) -> str:
    return f"upper(strftime({date_expr}, '%d-%b-%Y'))"


_ITEMS = """(
SELECT request_id, generate_subscripts(items, 1)::INT AS item_number, trim(unnest(items), ' ') AS item
FROM (SELECT DISTINCT request_id, string_split(party_id_list, ',') AS items FROM card_requests))
"""

_INVALID_LISTS = f"""(
SELECT request_id FROM {_ITEMS} WHERE NOT regexp_full_match(item, '([+-]?[0-9]{{1,18}})?'))
"""

PARTY_LIST_ITEMS = f"""
SELECT request_id, item_number, coalesce(try_cast(item AS BIGINT), 0) AS val
FROM {_ITEMS} WHERE request_id NOT IN {_INVALID_LISTS}
"""

_REQUESTS = """(
SELECT DISTINCT request_id, upper(rtrim(cert_nbr, ' ')) AS certificate_number, party_id_list
FROM card_requests)
"""

REQUEST_PARTIES = f"""
SELECT request_id, certificate_number, val AS party_id
FROM {_REQUESTS} JOIN ({PARTY_LIST_ITEMS}) USING (request_id) WHERE certificate_number IS NOT NULL
UNION
SELECT request_id, certificate_number, party_id
FROM {_REQUESTS} JOIN {MEMBERS} USING (certificate_number)
WHERE party_id_list IS NULL AND role = 'INSURED' AND party_id IS NOT NULL
"""

_ISSUED_VERSIONS = f"(SELECT * FROM {VERSIONS} JOIN {PRODUCTS} USING (product_code) WHERE detail IS NOT NULL)"

_ANY_VERSION = "v.certificate_number = r.certificate_number"

_ROSTER_CANDIDATES = f"""(
WITH pairs AS (
    SELECT request_id, m.*, v.group_name, v.master_number,
           CASE WHEN role = 'DEPENDANT' AND v.seq_nbr = m.seq_nbr THEN 'dependant'
                WHEN role <> 'INSURED' THEN NULL
                WHEN product_type <> 'GLOBAL' THEN 'primary'
                WHEN product_type IS NULL THEN NULL
                WHEN v.master_number = v.certificate_number THEN 'primary'
                WHEN v.master_number IS NOT NULL AND v.seq_nbr = m.seq_nbr THEN 'global' END AS way,
           CASE WHEN role = 'INSURED' AND product_type = 'GLOBAL' THEN v.detail.orig_dt END AS since
    FROM ({REQUEST_PARTIES}) r
    JOIN {MEMBERS} m ON m.certificate_number = r.certificate_number AND m.party_id = r.party_id
    JOIN {_ISSUED_VERSIONS} v ON {_ANY_VERSION}
    WHERE m.person IS NOT NULL AND m.insrd_id IS NOT NULL)
SELECT DISTINCT request_id, p.party_id, p.certificate_number, p.seq_nbr AS sequence_number,
       ext_id AS external_id, p.insrd_id AS insured_id,
       CASE way WHEN 'primary' THEN 'I' ELSE 'D' END AS insured_type,
       CASE WHEN way <> 'global' THEN p.group_name END AS group_name,
       CASE way WHEN 'dependant' THEN mst_insrd_id ELSE head.insrd_id END AS master_insured_id,
       person.name AS name, person.dob AS date_of_birth,
       coalesce(since, effect_dt) AS effective_date, expire_dt AS expire_date,
       id_card_ind AS id_card_indicator
FROM pairs p
LEFT JOIN ({LATEST_VERSION_INSUREDS}) head
  ON head.certificate_number = CASE WHEN way = 'global' THEN master_number END
WHERE way IN ('primary', 'dependant') OR head.certificate_number IS NOT NULL)
"""

_ROSTER_CONFLICTS = f"""(
SELECT request_id FROM {_ROSTER_CANDIDATES}
GROUP BY request_id, party_id, sequence_number HAVING count(*) > 1)
"""

INSURED_ROSTER = (
    f"SELECT * FROM {_ROSTER_CANDIDATES} WHERE request_id NOT IN {_ROSTER_CONFLICTS}"
)

_TERM_CANDIDATES = f"""(
SELECT DISTINCT certificate_number, seq_nbr AS sequence_number, effect_dt AS effective_date,
       expire_dt AS expire_date, detail.network_effect_dt AS plan_effective_date, product_code,
       upper(rtrim(app_type, ' ')) AS product_app_type, curr_cd AS currency_code, sold AS sold_date,
       detail.deduct AS deductible, agent_id, prod_type AS certificate_type,
       detail.pay_freq_cd AS invoice_frequency
FROM {_ISSUED_VERSIONS})
"""

_TERM_CONFLICTS = f"""(
SELECT certificate_number FROM {_TERM_CANDIDATES}
GROUP BY certificate_number, sequence_number HAVING count(*) > 1)
"""

CERTIFICATE_TERMS = f"""
SELECT * FROM {_TERM_CANDIDATES} WHERE certificate_number NOT IN {_TERM_CONFLICTS}
"""

_MEMBER_ROWS = f"""(
WITH persons AS (SELECT DISTINCT insrd_id, person FROM policy_members WHERE person IS NOT NULL)
SELECT request_id, r.party_id AS insured_party_id,
       coalesce(external_id, r.insured_id::VARCHAR) AS insured_id, r.certificate_number,
       sequence_number AS certificate_sequence, insured_type, group_name AS insured_group_name,
       coalesce(cover.ext_id, master_insured_id::VARCHAR, external_id, r.insured_id::VARCHAR)
           AS primary_insured_id,
       ('00000000000' || coalesce(master_insured_id, r.insured_id))[-11:] AS member_id,
       r.name AS insured_name, date_of_birth AS insured_dob, own.person.gender AS insured_gender,
       external_id AS insured_external_id,
       {_card_date_sql("effective_date")} AS insured_certificate_effective_date,
       {_card_date_sql("expire_date")} AS insured_certifcate_expiration_date,
       head.person.name AS primary_insured_name, cover.ext_id AS primary_insured_external_id,
       head.person.dob AS primary_insured_dob, head.person.gender AS primary_insured_gender,
       strftime(cover.effect_dt, '%d-%m-%Y') AS primary_insured_certificate_effective_date,
       strftime(cover.expire_dt, '%d-%m-%Y') AS primary_insured_certificate_expiration_date,
       own.person.ssn_passport AS insured_ssn_passport, effective_date, id_card_indicator
FROM ({INSURED_ROSTER}) r
LEFT JOIN persons own ON own.insrd_id = r.insured_id
LEFT JOIN persons head ON head.insrd_id = master_insured_id
LEFT JOIN {MEMBERS} cover
  ON cover.role = 'INSURED' AND cover.insrd_id = head.insrd_id
 AND cover.certificate_number = r.certificate_number AND cover.seq_nbr = sequence_number)
"""

CARD_MEMBER_FIELDS = f"""
SELECT DISTINCT * EXCLUDE (effective_date, id_card_indicator) FROM {_MEMBER_ROWS}
"""

CARD_POLICY_FIELDS = f"""
SELECT DISTINCT certificate_number, seq_nbr AS certificate_sequence, product_code,
       upper(rtrim(app_type, ' ')) AS app_type,
       {_card_date_sql("effect_dt")} AS certificate_effective_date,
       {_card_date_sql("expire_dt")} AS certificate_expire_date,
       {_card_date_sql("detail.network_effect_dt")} AS plan_effective_date,
       product_code AS certificate_product_code,
       CASE product_type WHEN 'GLOBAL' THEN '99990565' ELSE detail.rx_group_id END
           AS certificate_group_id,
       curr_cd AS certificate_currency, detail.deduct AS certificate_deductible,
       list_min([d.filename FOR d IN cert_documents IF d.type_cd_id = 506]) AS document_filename,
       coalesce(MAP {{'TRIP': 'Single-Trip', 'TRIP_PLATINUM': 'Platinum',
                     'TRIP_MULTITRIP': 'Multi-Trip'}}[upper(rtrim(family_code, ' '))], '') AS sub_plan,
       customer_number AS group_number,
       {_card_date_sql("detail.orig_dt")} AS certificate_original_effective_date
FROM {_ISSUED_VERSIONS}
"""

# One row per version, product and property. Products without properties get a single null property.
_PROPERTY_PAIRS = f"""(
SELECT v.*, property,
       (property.effect_dt IS NULL OR property.effect_dt <= sold)
           AND (property.expire_dt IS NULL OR property.expire_dt > sold) AS is_valid,
       property.expire_dt IS NULL OR property.effect_dt <= sold AS is_loose
FROM (SELECT *, row_number() OVER () AS pair
      FROM (SELECT DISTINCT * FROM {VERSIONS}) JOIN {PRODUCTS} USING (product_code)) v
LEFT JOIN unnest(properties) listed(property) ON true)
"""

CARD_COVER_LOOKUPS = f"""
SELECT DISTINCT certificate_number, seq_nbr AS certificate_sequence,
       first(property.prop_value ORDER BY property.val_id, property.prop_value) FILTER (
           is_valid AND property.prop_id = 66
           AND upper(rtrim(property.app_type, ' ')) = upper(rtrim(app_type, ' '))) AS plan,
       first(property.prop_value ORDER BY property.val_id, property.prop_value) FILTER (
           is_loose AND property.prop_id = 2) AS area_of_cover,
       first(property.prop_desc ORDER BY property.val_id, property.prop_desc) FILTER (
           is_valid AND property.prop_id = 2) AS area_of_cover_description_full
FROM {_PROPERTY_PAIRS}
GROUP BY pair, certificate_number, seq_nbr
"""

COVER_DISAGREEMENTS = f"""
SELECT product_code, count(*) FILTER (strict_id = loose_id) AS same_pick,
       count(*) FILTER (strict_id <> loose_id) AS different_pick,
       count(loose_id) FILTER (strict_id IS NULL) AS loose_only,
       count(strict_id) FILTER (loose_id IS NULL) AS strict_only,
       count(*) FILTER (coalesce(strict_id, loose_id) IS NULL) AS no_pick
FROM (SELECT pair, product_code,
             min(property.val_id) FILTER (is_valid AND property.prop_id = 2) AS strict_id,
             min(property.val_id) FILTER (is_loose AND property.prop_id = 2) AS loose_id
      FROM {_PROPERTY_PAIRS} GROUP BY ALL)
GROUP BY ALL
"""

AGENT_CARD_BLOCK = """
WITH addresses AS (
    SELECT * FROM (SELECT agent_id, unnest(addresses, recursive := true) FROM agents)
    WHERE upper(rtrim(usage_code, ' ')) = 'MKTG'),
lines AS (
    SELECT *, upper(rtrim(type_code, ' ')) AS kind
    FROM (SELECT agent_id, unnest(phones, recursive := true) FROM agents)
    WHERE upper(rtrim(usage_code, ' ')) = 'BIZNIS' AND is_active AND is_primary),
online AS (
    SELECT agent_id,
           first(econtact ORDER BY is_primary NULLS FIRST, econtact)
               FILTER (upper(rtrim(type_code, ' ')) = 'EMAIL') AS agent_email,
           first(econtact ORDER BY is_primary NULLS FIRST, econtact)
               FILTER (upper(rtrim(type_code, ' ')) = 'URL' AND is_active) AS agent_url
    FROM (SELECT agent_id, unnest(econtacts, recursive := true) FROM agents)
    WHERE upper(rtrim(usage_code, ' ')) = 'BIZNIS' GROUP BY agent_id)
SELECT DISTINCT a.agent_id, coalesce(contact_name, a.agent_name, '') AS agent_name,
       line1 AS agent_address_line1, line2 AS agent_address_line2, city AS agent_address_city,
       state_desc AS agent_address_state, country_desc AS agent_address_country,
       postal_code AS agent_address_postal_code, phone.phone_number AS agent_phone,
       fax.phone_number AS agent_fax, agent_email, agent_url,
       phone.extension AS agent_phone_extension
FROM agents a
LEFT JOIN addresses ON addresses.agent_id = a.agent_id
LEFT JOIN lines phone ON phone.agent_id = a.agent_id AND phone.kind = 'PHONE'
LEFT JOIN lines fax ON fax.agent_id = a.agent_id AND fax.kind = 'FAX'
LEFT JOIN online ON online.agent_id = a.agent_id
"""

ID_CARDS = f"""
SELECT DISTINCT request_id, {", ".join(CARD_FIELDS)}
FROM (
    SELECT * REPLACE (coalesce(agent_name, '') AS agent_name),
           {_card_date_sql("greatest(effective_date, network_from)")} AS network_effective_date,
           (kind = 'GROUP' AND id_card_indicator = 0 AND billing <> 'E') IS NOT TRUE
               AS can_send_id_card
    FROM {_MEMBER_ROWS}
    JOIN (SELECT certificate_number, sequence_number AS certificate_sequence, agent_id,
                 plan_effective_date AS network_from, upper(rtrim(certificate_type, ' ')) AS kind,
                 upper(rtrim(invoice_frequency, ' ')) AS billing
          FROM ({CERTIFICATE_TERMS})) USING (certificate_number, certificate_sequence)
    JOIN ({CARD_POLICY_FIELDS}) USING (certificate_number, certificate_sequence)
    JOIN ({CARD_COVER_LOOKUPS}) USING (certificate_number, certificate_sequence)
    LEFT JOIN ({AGENT_CARD_BLOCK}) USING (agent_id))
"""

ID_CARDS_BY_OWN_VERSION = ID_CARDS.replace(
    _ANY_VERSION, f"{_ANY_VERSION} AND v.seq_nbr = m.seq_nbr"
)

CARD_REQUEST_OUTCOMES = f"""
SELECT request_id,
       CASE WHEN certificate_number IS NULL THEN 'no_certificate'
            WHEN request_id IN {_INVALID_LISTS} THEN 'bad_list'
            WHEN request_id IN {_ROSTER_CONFLICTS} OR certificate_number IN {_TERM_CONFLICTS}
                THEN 'key_conflict'
            WHEN cards IS NULL THEN 'no_cards' ELSE 'served' END AS outcome,
       coalesce(cards, 0) AS card_count, coalesce(held, 0) AS held_count
FROM {_REQUESTS}
LEFT JOIN (SELECT request_id, count(*) AS cards, count(*) FILTER (NOT can_send_id_card) AS held
           FROM ({ID_CARDS}) GROUP BY request_id) USING (request_id)
"""

CERTIFICATE_SUMMARIES = f"""
SELECT certificate_number, count(DISTINCT seq_nbr) AS version_count, max(seq_nbr) AS latest_sequence,
       count(DISTINCT master_number) FILTER (master_number <> certificate_number) AS master_count,
       count(DISTINCT product_code) FILTER (product_code IN (SELECT product_code FROM {PRODUCTS}))
           AS product_count,
       count(DISTINCT agent_id) FILTER (agent_id IN (SELECT agent_id FROM agents)) AS agent_count,
       count(DISTINCT party_id) AS party_count, count(DISTINCT insrd_id) AS person_count
FROM (SELECT certificate_number, seq_nbr, master_number, product_code, agent_id FROM {VERSIONS}
      UNION ALL BY NAME SELECT certificate_number, party_id, insrd_id FROM {MEMBERS})
GROUP BY certificate_number
"""
