"""DuckDB reference queries for the warehouse jobs, using the jobs' default parameters."""

from martwright.plans.sales.duckdb_sql import (
    DATED_SALES,
    current_lines_sql,
    date_from_key_sql,
)

SALES_LOAD_OUTCOMES = f"""
SELECT sales_order_number, sales_order_line_number, revision_number, outcome,
       CASE WHEN outcome = 'loaded' THEN order_date_key // 100 END AS order_month
FROM (
    SELECT *, CASE
        WHEN revision_number < max(revision_number) OVER (
            PARTITION BY sales_order_number, sales_order_line_number) THEN 'superseded'
        WHEN order_quantity = 0 THEN 'cancelled'
        WHEN sales_order_line_number NOT BETWEEN 0 AND 255 OR revision_number NOT BETWEEN 0 AND 255
          OR length(rtrim(sales_order_number, ' ')) > 20
          OR length(rtrim(carrier_tracking_number, ' ')) > 25
          OR length(rtrim(customer_po_number, ' ')) > 25 THEN 'bad_value'
        WHEN {date_from_key_sql("order_date_key")} IS NULL OR {date_from_key_sql("due_date_key")} IS NULL
          OR {date_from_key_sql("ship_date_key")} IS NULL THEN 'bad_date'
        WHEN customer_key NOT IN (SELECT customer_key FROM dim_customer) THEN 'unknown_customer'
        WHEN product_key NOT IN (SELECT product_key FROM dim_product) THEN 'unknown_product'
        WHEN sales_territory_key NOT IN (SELECT sales_territory_key FROM dim_sales_territory)
            THEN 'unknown_territory'
        ELSE 'loaded' END AS outcome
    FROM (SELECT DISTINCT * FROM fact_internet_sales))
"""

MERGED_SALES = f"""
SELECT sales_order_number, sales_order_line_number, merged.revision_number, merged.customer_key,
       merged.order_quantity, merged.sales_amount,
       CASE WHEN earlier.revision_number IS NULL THEN 'inserted'
            WHEN earlier.revision_number = merged.revision_number THEN 'kept'
            ELSE 'updated' END AS action
FROM ({current_lines_sql()}) merged
LEFT JOIN ({current_lines_sql("recorded_at < TIMESTAMP '2008-01-01'")}) earlier
USING (sales_order_number, sales_order_line_number)
"""

LOADED_CUSTOMER_KEYS = """
WITH customers AS (
    SELECT customer_key AS source_key, upper(rtrim(customer_alternate_key, ' ')) AS account,
           (date_first_purchase < DATE '2008-01-01') IS NOT TRUE AS is_new
    FROM dim_customer),
existing AS (SELECT * FROM customers WHERE NOT is_new)
SELECT source_key AS customer_key, * FROM existing
UNION ALL
SELECT (SELECT coalesce(max(source_key), 0) FROM existing) + row_number() OVER (ORDER BY account),
       min(source_key), account, true
FROM customers ANTI JOIN existing USING (account)
WHERE is_new AND account IS NOT NULL
GROUP BY account
"""

FIRST_PURCHASE_CORRECTIONS = f"""
SELECT customer_key, date_first_purchase AS old_date, min(day) AS new_date
FROM dim_customer JOIN ({DATED_SALES}) USING (customer_key)
GROUP BY ALL HAVING min(day) IS DISTINCT FROM date_first_purchase
"""

DUPLICATE_LINES = """
SELECT upper(rtrim(sales_order_number, ' ')) AS sales_order_number, sales_order_line_number,
       count(*) AS row_count, count(DISTINCT revision_number) AS revision_count,
       max(revision_number) AS latest_revision
FROM fact_internet_sales GROUP BY 1, 2 HAVING count(*) > 1
"""

UNIQUE_KEY_VIOLATIONS = """
SELECT table_name, row_key, min(row_key) OVER same AS group_key, count(*) OVER same AS group_size
FROM (
    SELECT 'dim_customer' AS table_name, customer_key AS row_key, customer_alternate_key AS code,
           NULL::TIMESTAMP AS start_date
    FROM dim_customer
    UNION ALL SELECT 'dim_product', product_key, product_alternate_key, start_date FROM dim_product
    UNION ALL
    SELECT 'dim_sales_territory', sales_territory_key, sales_territory_alternate_key::VARCHAR, NULL
    FROM dim_sales_territory)
WINDOW same AS (PARTITION BY table_name, upper(rtrim(code, ' ')), start_date)
QUALIFY group_size > 1
"""

FOREIGN_KEY_VIOLATIONS = f"""
WITH links AS (
    SELECT 'fact_internet_sales' AS table_name, column_name, missing_value
    FROM fact_internet_sales UNPIVOT (missing_value FOR column_name IN (
        customer_key, product_key, sales_territory_key,
        order_date_key, due_date_key, ship_date_key))
    UNION ALL
    SELECT 'dim_customer', 'sales_territory_key', sales_territory_key
    FROM dim_customer WHERE sales_territory_key IS NOT NULL)
SELECT *, count(*) AS row_count
FROM links
WHERE CASE column_name
    WHEN 'customer_key' THEN missing_value NOT IN (SELECT customer_key FROM dim_customer)
    WHEN 'product_key' THEN missing_value NOT IN (SELECT product_key FROM dim_product)
    WHEN 'sales_territory_key'
        THEN missing_value NOT IN (SELECT sales_territory_key FROM dim_sales_territory)
    ELSE {date_from_key_sql("missing_value")} IS NULL END
GROUP BY ALL
"""

CUSTOMER_COLUMN_VIOLATIONS = """
WITH widths(width, names) AS (
    VALUES (1, ['marital_status', 'gender', 'house_owner_flag']), (8, ['title']), (10, ['suffix']),
           (15, ['customer_alternate_key', 'commute_distance']), (20, ['phone']),
           (40, ['english_education', 'spanish_education', 'french_education']),
           (50, ['first_name', 'middle_name', 'last_name', 'email_address']),
           (100, ['english_occupation', 'spanish_occupation', 'french_occupation']),
           (120, ['address_line1', 'address_line2'])),
cells AS (
    UNPIVOT (SELECT customer_key, COLUMNS(* EXCLUDE customer_key)::VARCHAR FROM dim_customer)
    ON COLUMNS(* EXCLUDE customer_key) INTO NAME column_name VALUE cell)
SELECT customer_key, column_name, 'too_long' AS violation, length(rtrim(cell, ' '))::INT AS found
FROM cells JOIN (SELECT width, unnest(names) AS column_name FROM widths) USING (column_name)
WHERE found > width
UNION ALL
SELECT customer_key, column_name, 'out_of_range', try_cast(cell AS INT) FROM cells
WHERE column_name IN ('total_children', 'number_children_at_home', 'number_cars_owned')
  AND try_cast(cell AS INT) NOT BETWEEN 0 AND 255
UNION ALL
SELECT customer_key, 'customer_alternate_key', 'missing', NULL
FROM dim_customer WHERE customer_alternate_key IS NULL
"""

OUTDATED_PRODUCT_VERSIONS = """
SELECT sales_order_number, sales_order_line_number, revision_number,
       f.product_key AS booked_product_key, min(v.product_key) AS valid_product_key
FROM fact_internet_sales f
JOIN dim_product p ON p.product_key = f.product_key AND p.product_alternate_key IS NOT NULL
LEFT JOIN dim_product v
  ON upper(rtrim(v.product_alternate_key, ' ')) = upper(rtrim(p.product_alternate_key, ' '))
 AND coalesce(v.start_date <= f.order_date, true) AND coalesce(v.end_date > f.order_date, true)
WHERE f.order_date IS NOT NULL
GROUP BY ALL HAVING min(v.product_key) IS DISTINCT FROM f.product_key
"""

SALES_DATE_PARTS = f"""
SELECT sales_order_number, sales_order_line_number, revision_number,
       digits[5:6] AS month_text, digits[7:8] AS day_text,
       {date_from_key_sql("order_date_key")}::TIMESTAMP AS built_date,
       CASE WHEN due_date IS NOT NULL THEN least(ship_date, due_date) END AS minimum_date
FROM (SELECT *, CASE WHEN order_date_key BETWEEN 10000000 AND 99999999
                     THEN order_date_key::VARCHAR END AS digits
      FROM fact_internet_sales)
"""

DUPLICATE_CUSTOMERS = """
SELECT customer_key, first_name, last_name,
       min(customer_key) OVER same AS group_key, count(*) OVER same AS group_size
FROM dim_customer
WHERE birth_date IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
WINDOW same AS (
    PARTITION BY birth_date, upper(rtrim(first_name, ' ')), upper(rtrim(last_name, ' ')))
QUALIFY group_size > 1
"""

WAREHOUSE_LOAD_COUNTS = f"""
WITH bad AS (SELECT customer_key FROM ({CUSTOMER_COLUMN_VIOLATIONS})),
territories AS (
    SELECT sales_territory_key, CASE WHEN EXISTS (
        FROM dim_sales_territory o WHERE o.sales_territory_key < t.sales_territory_key
         AND o.sales_territory_alternate_key IS NOT DISTINCT FROM t.sales_territory_alternate_key)
        THEN 'duplicate_key' ELSE 'loaded' END AS outcome
    FROM dim_sales_territory t),
products AS (
    SELECT product_key, CASE WHEN EXISTS (
        FROM dim_product o WHERE o.product_key < p.product_key
         AND o.start_date IS NOT DISTINCT FROM p.start_date
         AND upper(rtrim(o.product_alternate_key, ' '))
             IS NOT DISTINCT FROM upper(rtrim(p.product_alternate_key, ' ')))
        THEN 'duplicate_key' ELSE 'loaded' END AS outcome
    FROM dim_product p),
customers AS (
    SELECT customer_key, CASE
        WHEN customer_key IN (FROM bad) THEN 'bad_value'
        WHEN EXISTS (
            FROM dim_customer o WHERE o.customer_key < c.customer_key
             AND o.customer_key NOT IN (FROM bad)
             AND upper(rtrim(o.customer_alternate_key, ' ')) = upper(rtrim(c.customer_alternate_key, ' ')))
            THEN 'duplicate_key'
        WHEN c.sales_territory_key IS NOT NULL AND t.outcome IS NULL THEN 'unknown_territory'
        WHEN t.outcome <> 'loaded' THEN 'rejected_parent' ELSE 'loaded' END AS outcome
    FROM dim_customer c LEFT JOIN territories t USING (sales_territory_key)),
sales AS (
    SELECT sales_amount, CASE
        WHEN own.outcome = 'loaded' AND [c.outcome, p.outcome, t.outcome] <> ['loaded', 'loaded', 'loaded']
        THEN 'rejected_parent' ELSE own.outcome END AS outcome
    FROM (SELECT DISTINCT * FROM fact_internet_sales)
    JOIN ({SALES_LOAD_OUTCOMES}) own USING (sales_order_number, sales_order_line_number, revision_number)
    LEFT JOIN customers c USING (customer_key)
    LEFT JOIN products p USING (product_key)
    LEFT JOIN territories t USING (sales_territory_key))
SELECT table_name, outcome, count(*) AS row_count, sum(sales_amount)::DECIMAL(29,4) AS sales_amount
FROM (SELECT 'fact_internet_sales' AS table_name, outcome, sales_amount FROM sales
      UNION ALL SELECT 'dim_product', outcome, NULL FROM products
      UNION ALL SELECT 'dim_customer', outcome, NULL FROM customers
      UNION ALL SELECT 'dim_sales_territory', outcome, NULL FROM territories)
GROUP BY ALL
"""

PRODUCT_VERSION_PROBLEMS = """
WITH versions AS (
    SELECT upper(rtrim(product_alternate_key, ' ')) AS product, product_key, start_date, end_date,
           coalesce(start_date, '-infinity') AS since, coalesce(end_date, 'infinity') AS until
    FROM dim_product WHERE product_alternate_key IS NOT NULL),
pairs AS (
    SELECT v.*, o AS other FROM versions v JOIN versions o
      ON o.product = v.product AND (o.since, o.product_key) < (v.since, v.product_key)),
latest AS (
    FROM pairs WHERE since < until AND other.since < other.until
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY other.until DESC, other.product_key) = 1)
SELECT product AS product_alternate_key, product_key, 'gap' AS problem,
       other.product_key AS other_product_key, other.end_date AS from_date, start_date AS to_date
FROM latest WHERE other.until < since
UNION ALL
SELECT product, product_key, 'overlap', other.product_key, start_date, least(other.end_date, end_date)
FROM latest WHERE other.until > since
UNION ALL
SELECT product, product_key, 'equal_start', min(other.product_key), NULL, NULL
FROM pairs WHERE other.since = since GROUP BY product, product_key
UNION ALL
SELECT product, product_key, 'empty', NULL, NULL, NULL FROM versions WHERE until <= since
"""
