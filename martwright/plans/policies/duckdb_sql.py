"""DuckDB reference queries for the policy results, using the jobs' default parameters."""

VERSIONS = """(
SELECT *, upper(rtrim(cert_nbr, ' ')) AS certificate_number,
       upper(rtrim(detail.mst_cert_nbr, ' ')) AS master_number,
       upper(rtrim(prod_cd, ' ')) AS product_code, coalesce(sold_dt, create_dt) AS sold
FROM policy_versions)
"""

MEMBERS = """(
SELECT *, upper(rtrim(cert_nbr, ' ')) AS certificate_number, upper(rtrim(member_role, ' ')) AS role
FROM policy_members)
"""

PRODUCTS = """(
SELECT * EXCLUDE (prod_cd), upper(rtrim(prod_cd, ' ')) AS product_code,
       upper(rtrim(prod_type, ' ')) AS product_type
FROM policy_products)
"""

UNSTAGEABLE_MEMBERS = """
SELECT party_id, cert_nbr, seq_nbr, insrd_id,
       concat_ws(',',
           CASE WHEN party_id IS NULL THEN 'party_id' END,
           CASE WHEN length(rtrim(cert_nbr, ' ')) > 13 THEN 'cert_nbr' END,
           CASE WHEN length(rtrim(ext_id, ' ')) > 100 THEN 'ext_id' END,
           CASE WHEN length(rtrim(person.name, ' ')) > 100 THEN 'name' END,
           CASE WHEN id_card_ind NOT BETWEEN 0 AND 255 THEN 'id_card_ind' END) AS failed_columns
FROM policy_members WHERE failed_columns <> ''
"""

LATEST_VERSION_INSUREDS = f"""
SELECT certificate_number, seq_nbr, party_id, insrd_id, person.name AS name
FROM {MEMBERS} m
WHERE role = 'INSURED' AND seq_nbr = (
    SELECT max(v.seq_nbr) FROM {VERSIONS} v WHERE v.certificate_number = m.certificate_number)
"""

DEPENDANT_PRIMARIES = f"""
SELECT DISTINCT d.certificate_number, d.seq_nbr, d.insrd_id AS dependant_id,
       d.person.name AS dependant_name, d.mst_insrd_id AS primary_id, p.person.name AS primary_name,
       p.role IS NOT NULL AS primary_found,
       coalesce(coalesce(d.expire_dt, 'infinity') > p.expire_dt, false) AS outlasts_primary
FROM {MEMBERS} d
LEFT JOIN {MEMBERS} p ON p.role = 'INSURED' AND p.certificate_number = d.certificate_number
                     AND p.seq_nbr = d.seq_nbr AND p.insrd_id = d.mst_insrd_id
WHERE d.role = 'DEPENDANT'
"""

MEMBERS_IN_FORCE = f"""
SELECT instant::DATE AS census_date, product_code, count(DISTINCT insrd_id) AS member_count,
       count(DISTINCT certificate_number) AS certificate_count
FROM {MEMBERS} m
JOIN {VERSIONS} v USING (certificate_number, seq_nbr)
JOIN generate_series(TIMESTAMP '2013-01-01', TIMESTAMP '2018-02-01', INTERVAL 1 MONTH) s(instant)
  ON coalesce(m.effect_dt, '-infinity') <= instant AND coalesce(m.expire_dt, 'infinity') > instant
WHERE insrd_id IS NOT NULL
GROUP BY ALL
"""

POLICY_VERSION_CHANGES = f"""
WITH terms AS (
    SELECT * FROM (
        SELECT DISTINCT certificate_number, seq_nbr, product_code, agent_id, detail.deduct AS deduct,
               upper(rtrim(curr_cd, ' ')) AS currency, upper(rtrim(group_name, ' ')) AS employer
        FROM {VERSIONS})
    QUALIFY count(*) OVER (PARTITION BY certificate_number, seq_nbr) = 1)
SELECT t.certificate_number, t.seq_nbr, p.seq_nbr AS previous_seq_nbr,
       concat_ws(',',
           CASE WHEN t.product_code IS DISTINCT FROM p.product_code THEN 'prod_cd' END,
           CASE WHEN t.currency IS DISTINCT FROM p.currency THEN 'curr_cd' END,
           CASE WHEN t.employer IS DISTINCT FROM p.employer THEN 'group_name' END,
           CASE WHEN t.agent_id IS DISTINCT FROM p.agent_id THEN 'agent_id' END,
           CASE WHEN t.deduct IS DISTINCT FROM p.deduct THEN 'deduct' END) AS changed_terms
FROM terms t ASOF JOIN terms p ON p.certificate_number = t.certificate_number AND t.seq_nbr > p.seq_nbr
WHERE changed_terms <> ''
"""

CARD_REISSUE_LIST = f"""
SELECT DISTINCT c.certificate_number, c.seq_nbr, m.party_id, changed_terms
FROM ({POLICY_VERSION_CHANGES}) c
JOIN {MEMBERS} m ON m.certificate_number = c.certificate_number AND m.seq_nbr = c.seq_nbr
JOIN {MEMBERS} e ON e.certificate_number = c.certificate_number AND e.seq_nbr = c.previous_seq_nbr
                AND e.party_id = m.party_id
"""

PERIOD_PROBLEMS = f"""
SELECT *, CASE WHEN expire_dt < effect_dt THEN 'reversed'
               WHEN effect_dt < previous_expire_dt THEN 'overlap'
               WHEN effect_dt > previous_expire_dt THEN 'gap' END AS problem
FROM (
    SELECT *, lag(expire_dt) OVER (PARTITION BY certificate_number
                                   ORDER BY seq_nbr, effect_dt, expire_dt) AS previous_expire_dt
    FROM (SELECT DISTINCT certificate_number, seq_nbr, effect_dt, expire_dt FROM {VERSIONS}
          WHERE effect_dt IS NOT NULL AND expire_dt IS NOT NULL))
WHERE problem IS NOT NULL
"""

BROKEN_POLICY_LINKS = f"""
WITH versions AS {VERSIONS}, members AS {MEMBERS}
SELECT rule_name, certificate_number, seq_nbr AS sequence_number, count(*) AS row_count
FROM (
    SELECT 'member_version' AS rule_name, certificate_number, seq_nbr
    FROM members ANTI JOIN versions USING (certificate_number, seq_nbr)
    UNION ALL
    SELECT 'member_primary', m.certificate_number, m.seq_nbr
    FROM members m ANTI JOIN members p
      ON p.role = 'INSURED' AND p.certificate_number = m.certificate_number
     AND p.seq_nbr = m.seq_nbr AND p.insrd_id = m.mst_insrd_id
    WHERE m.mst_insrd_id IS NOT NULL
    UNION ALL
    SELECT 'version_master', certificate_number, seq_nbr
    FROM versions WHERE master_number NOT IN (SELECT certificate_number FROM versions)
    UNION ALL
    SELECT 'version_product', certificate_number, seq_nbr
    FROM versions ANTI JOIN {PRODUCTS} USING (product_code) WHERE product_code IS NOT NULL
    UNION ALL
    SELECT 'version_agent', certificate_number, seq_nbr
    FROM versions ANTI JOIN agents USING (agent_id) WHERE agent_id IS NOT NULL)
GROUP BY ALL
"""

CERTIFICATE_FAMILY_ROOTS = f"""
WITH RECURSIVE links AS (
    SELECT certificate_number AS node, nullif(min(master_number), certificate_number) AS parent
    FROM (SELECT * FROM {VERSIONS}
          QUALIFY seq_nbr = max(seq_nbr) OVER (PARTITION BY certificate_number))
    GROUP BY certificate_number),
walks AS (
    SELECT node AS origin, [node] AS visited, parent FROM links
    UNION ALL
    SELECT origin, list_append(visited, links.node), links.parent
    FROM walks JOIN links ON links.node = walks.parent AND NOT list_contains(visited, links.node))
SELECT origin AS certificate_number,
       CASE WHEN parent IS NULL THEN visited[-1] END AS root_certificate,
       CASE WHEN parent IS NULL THEN len(visited)::INT - 1 END AS depth,
       CASE WHEN parent IS NULL THEN 'ok' WHEN list_contains(visited, parent) THEN 'cycle'
            ELSE 'orphan' END AS status
FROM walks
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY origin)
"""
