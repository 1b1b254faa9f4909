"""Plain DuckDB SQL equivalents of the claim and case jobs, using one join per attribute."""


def _rows(kind: str, type_id: str | None = None) -> str:
    type_filter = f"AND upper(rtrim(type_id, ' ')) = '{type_id}'" if type_id else ""
    return f"(SELECT * FROM case_store WHERE lower(rtrim(record_kind, ' ')) = '{kind}' {type_filter})"


def _attribute_subquery(kind: str, name: str) -> str:
    return f"(SELECT source_id, pak_value AS {name} FROM {_rows(kind, name.upper())})"


def _related_entity_subquery(role: str) -> str:
    return f"""(
    SELECT r.source_id, e.source_id AS {role}_id
    FROM {_rows("relation", role.upper())} r
    LEFT JOIN {_rows("entity")} e ON e.source_id = r.entity_id)
    """


_CASES = f"""(
SELECT source_id, pak_value AS case_tag, upper(rtrim(pak_value, ' ')) AS tag,
       upper(rtrim(type_id, ' ')) AS case_type
FROM {_rows("case")})
"""

CASE_REQUIRED_ATTRIBUTES = f"""
SELECT source_id AS case_id, case_tag, client_code, product, appt_type, reg_number, appt_date
FROM {_CASES}
JOIN {_attribute_subquery("case_prop", "client_code")} USING (source_id)
JOIN {_attribute_subquery("case_prop", "product")} USING (source_id)
JOIN {_attribute_subquery("case_prop", "appt_type")} USING (source_id)
JOIN {_attribute_subquery("case_prop", "reg_number")} USING (source_id)
JOIN {_attribute_subquery("case_prop", "appt_date")} USING (source_id)
"""

CASE_OPTIONAL_ATTRIBUTES = f"""
SELECT c.source_id AS case_id, insured_id, appt_location, member_number, dob, gender, effective_dates
FROM {_CASES} c
JOIN {_related_entity_subquery("insured")} i ON i.source_id = c.source_id
LEFT JOIN {_attribute_subquery("case_prop", "appt_location")} l ON l.source_id = c.source_id
LEFT JOIN {_attribute_subquery("entity_prop", "member_number")} m ON m.source_id = insured_id
LEFT JOIN {_attribute_subquery("entity_prop", "dob")} d ON d.source_id = insured_id
LEFT JOIN {_attribute_subquery("entity_prop", "gender")} g ON g.source_id = insured_id
LEFT JOIN {_attribute_subquery("entity_prop", "effective_dates")} e ON e.source_id = insured_id
"""

CASE_RELATED_ENTITIES = f"""
SELECT source_id AS case_id, case_tag, insured_id, facility_id, physician_id
FROM {_CASES}
JOIN {_related_entity_subquery("insured")} USING (source_id)
LEFT JOIN {_related_entity_subquery("facility")} USING (source_id)
LEFT JOIN {_related_entity_subquery("physician")} USING (source_id)
"""

FACILITY_CASE_LOAD = f"""
SELECT f.entity_id AS facility_id, appt_month, count(DISTINCT source_id) AS case_count,
       count(DISTINCT i.entity_id) AS insured_count, count(DISTINCT p.entity_id) AS physician_count
FROM {_rows("case", "APPOINTMENT")}
JOIN {_rows("relation", "FACILITY")} f USING (source_id)
LEFT JOIN {_rows("relation", "INSURED")} i USING (source_id)
LEFT JOIN {_rows("relation", "PHYSICIAN")} p USING (source_id)
LEFT JOIN (
    SELECT source_id, strftime(min(try_cast(appt_date AS DATE)), '%Y%m')::INT AS appt_month
    FROM {_attribute_subquery("case_prop", "appt_date")}
    WHERE regexp_full_match(appt_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') AND appt_date >= '0001'
    GROUP BY source_id) USING (source_id)
WHERE f.entity_id IS NOT NULL
GROUP BY ALL
"""

CASE_LINK_GROUPS = f"""
WITH RECURSIVE insureds AS (
    SELECT DISTINCT source_id, entity_id FROM {_rows("relation", "INSURED")}
    WHERE source_id IN (SELECT source_id FROM {_CASES})),
reach AS (
    SELECT source_id AS case_id, source_id AS reached FROM {_CASES}
    UNION
    SELECT case_id, other.source_id
    FROM reach JOIN insureds own ON own.source_id = reached JOIN insureds other USING (entity_id))
SELECT case_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY case_id
"""

DANGLING_CASE_ROWS = f"""
SELECT missing_kind, missing_id, count(*) FILTER (NOT is_relation) AS attribute_rows,
       count(*) FILTER (is_relation) AS relation_rows
FROM (SELECT 'case' AS missing_kind, source_id AS missing_id, false AS is_relation
      FROM {_rows("case_prop")}
      UNION ALL SELECT 'case', source_id, true FROM {_rows("relation")}
      UNION ALL SELECT 'entity', source_id, false FROM {_rows("entity_prop")}
      UNION ALL SELECT 'entity', entity_id, true FROM {_rows("relation")} WHERE entity_id IS NOT NULL)
ANTI JOIN case_store ON source_id = missing_id AND lower(rtrim(record_kind, ' ')) = missing_kind
GROUP BY ALL
"""

_CLAIMS = "(SELECT *, upper(rtrim(form_id, ' ')) AS tag FROM claim_authorizations)"

_MISSING = f"(SELECT * FROM {_CLAIMS} WHERE claim_source_id = 26 AND reg_num IS NULL)"

CLAIMS_MISSING = f"SELECT claim_id, form_id, format(',''{{}}''', form_id) AS list_line FROM {_MISSING}"

_REGISTRATION_NUMBERS = f"""(
SELECT source_id, upper(rtrim(reg_number[:20], ' ')) AS registration
FROM {_attribute_subquery("case_prop", "reg_number")} WHERE registration <> '')
"""

_VALIDATED_CASES = f"""(
SELECT *, CASE
    WHEN case_type IS DISTINCT FROM 'APPOINTMENT' THEN 1
    WHEN source_id NOT IN (SELECT case_id FROM ({CASE_REQUIRED_ATTRIBUTES})) THEN 2
    WHEN source_id NOT IN (SELECT source_id FROM {_attribute_subquery("case_prop", "client_code")}
                           WHERE upper(rtrim(client_code, ' ')) = 'KSTL') THEN 3
    WHEN source_id NOT IN (SELECT source_id FROM {_rows("relation", "INSURED")}) THEN 4
    WHEN registration IS NULL THEN 5
    ELSE 6 END AS reached
FROM {_CASES} LEFT JOIN {_REGISTRATION_NUMBERS} USING (source_id))
"""

RECOVERED_NUMBERS = f"""
SELECT *, format(',(''{{}}'',''{{}}'')', case_tag, registration) AS patch_line
FROM (SELECT DISTINCT upper(rtrim(case_tag[:20], ' ')) AS case_tag, registration
      FROM {_VALIDATED_CASES} WHERE reached = 6 AND tag IN (SELECT tag FROM {_MISSING}))
"""

UNAMBIGUOUS_PATCH = f"""
SELECT case_tag AS tag, min(registration) AS registration
FROM ({RECOVERED_NUMBERS}) GROUP BY ALL HAVING count(*) = 1
"""

BACKFILLED_CLAIMS = f"""
SELECT claim_id, form_id, claim_source_id, coalesce(registration, reg_num) AS reg_num, received_at,
       registration IS NOT NULL AS updated
FROM {_CLAIMS} LEFT JOIN ({UNAMBIGUOUS_PATCH}) USING (tag)
"""

FILLED_CLAIMS = f"""
SELECT claim_id, form_id, claim_source_id, coalesce(reg_num, found) AS reg_num,
       found IS NOT NULL AS repaired
FROM claim_authorizations
LEFT JOIN (SELECT claim_id, min(registration) AS found
           FROM {_MISSING} JOIN {_VALIDATED_CASES} USING (tag) WHERE reached = 6
           GROUP BY claim_id HAVING count(DISTINCT registration) = 1) USING (claim_id)
"""

CLAIMS_REPAIR_OUTCOMES = f"""
SELECT claim_id, form_id,
       CASE WHEN furthest IS NULL THEN 'no_case' WHEN number_count > 1 THEN 'conflict'
            ELSE ['wrong_type', 'missing_attribute', 'other_client', 'no_insured', 'blank_number',
                  'recovered'][furthest] END AS outcome,
       number_count
FROM (SELECT claim_id, form_id, max(reached) AS furthest,
             count(DISTINCT registration) FILTER (reached = 6) AS number_count
      FROM {_MISSING} LEFT JOIN {_VALIDATED_CASES} USING (tag) GROUP BY ALL)
"""

REGISTRATION_MISMATCHES = f"""
SELECT claim_id, form_id, reg_num, count(DISTINCT registration) AS known_count,
       min(registration) AS lowest_known
FROM {_CLAIMS} JOIN {_CASES} USING (tag) JOIN {_REGISTRATION_NUMBERS} USING (source_id)
WHERE rtrim(reg_num[:20], ' ') <> ''
GROUP BY ALL HAVING bool_and(registration <> upper(rtrim(reg_num[:20], ' ')))
"""
