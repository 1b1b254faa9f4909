"""DuckDB SQL equivalents of the sales jobs, using the jobs' default parameters."""


def date_from_key_sql(key: str) -> str:
    """Return SQL that converts a yyyymmdd column to a date, or null if the date is invalid."""
    return (
        f"(CASE WHEN {key} BETWEEN 10000000 AND 99999999 "
        f"THEN try_cast(format('{{}}-{{}}-{{}}', {key} // 10000, {key} // 100 % 100, {key} % 100) "
        "AS DATE) END)"
    )


DATED_SALES = f"""
SELECT *, (year(day) + (month(day) >= 7)::INT)::INT AS fiscal_year
FROM (SELECT *, {date_from_key_sql("order_date_key")} AS day FROM fact_internet_sales)
WHERE day IS NOT NULL
"""

QUALIFYING_LINES = f"""
SELECT f.*, p.category_name, p.subcategory_name,
       coalesce(p.model_name, p.english_product_name) AS model,
       t.sales_territory_group AS region,
       (2018 - year(c.birth_date) - (strftime(c.birth_date, '%m%d') > '0228')::INT)::INT AS age,
       CASE WHEN c.yearly_income > 60000 THEN 'High'
            WHEN c.yearly_income >= 40000 OR c.yearly_income IS NULL THEN 'Moderate'
            ELSE 'Low' END AS income_group
FROM ({DATED_SALES}) f
JOIN dim_product p ON p.product_key = f.product_key AND p.category_name IS NOT NULL
JOIN dim_customer c ON c.customer_key = f.customer_key
JOIN dim_sales_territory t ON t.sales_territory_key = c.sales_territory_key
"""

SALES_FEATURES = f"""
SELECT category_name, model, customer_key, region, age, income_group,
       year(day)::INT AS calendar_year, fiscal_year, month(day)::INT AS month,
       sales_order_number AS order_number, sales_order_line_number AS line_number,
       order_quantity AS quantity, extended_amount AS amount
FROM ({QUALIFYING_LINES})
"""

SALES_FEATURE_COVERAGE = f"""
SELECT year(day + INTERVAL 6 MONTH)::INT AS fiscal_year,
       CASE WHEN day IS NULL THEN 'bad_date'
            WHEN p.product_key IS NULL THEN 'unknown_product'
            WHEN category_name IS NULL THEN 'no_category'
            WHEN c.customer_key IS NULL THEN 'unknown_customer'
            WHEN t.sales_territory_key IS NULL THEN 'no_territory'
            ELSE 'included' END AS fate,
       count(*) AS row_count, sum(extended_amount)::DECIMAL(29,4) AS amount
FROM (SELECT *, {date_from_key_sql("order_date_key")} AS day FROM fact_internet_sales) f
LEFT JOIN dim_product p ON p.product_key = f.product_key
LEFT JOIN dim_customer c ON c.customer_key = f.customer_key
LEFT JOIN dim_sales_territory t ON t.sales_territory_key = c.sales_territory_key
GROUP BY ALL
"""

MONTHLY_MODEL_SERIES = f"""
WITH codes(name, code) AS (
    VALUES ('MOUNTAIN-100', 'M200'), ('MOUNTAIN-200', 'M200'), ('ROAD-150', 'R250'),
           ('ROAD-250', 'R250'), ('ROAD-650', 'R750'), ('ROAD-750', 'R750'),
           ('TOURING-1000', 'T1000'))
SELECT code || ' ' || region AS model_region, calendar_year * 100 + month AS time_index,
       sum(quantity)::BIGINT AS quantity, sum(amount)::DECIMAL(29,4) AS amount,
       calendar_year, month, make_date(calendar_year, month, 25)::TIMESTAMP AS reporting_date
FROM ({SALES_FEATURES}) JOIN codes ON name = upper(rtrim(model, ' '))
GROUP BY model_region, calendar_year, month
"""

TARGET_MAIL = f"""
SELECT c.* EXCLUDE (city, state_province_code, state_province_name, country_region_code,
                    country_region_name, postal_code, sales_territory_key),
       region, age, bike_buyer
FROM dim_customer c
JOIN (SELECT customer_key, region, age,
             bool_or(upper(rtrim(category_name, ' ')) = 'BIKES')::INT AS bike_buyer
      FROM ({SALES_FEATURES}) GROUP BY ALL) USING (customer_key)
"""

BASKET_ORDERS = f"""
SELECT DISTINCT order_number, customer_key, region, income_group
FROM ({SALES_FEATURES}) WHERE fiscal_year = 2008
"""

BASKET_LINES = f"""
SELECT order_number, line_number, model FROM ({SALES_FEATURES}) WHERE fiscal_year = 2008
"""

MINING_TABLE_SIZES = f"""
SELECT 'sales_features' AS table_name, count(*) AS row_count, sum(amount)::DECIMAL(29,4) AS amount
FROM ({SALES_FEATURES})
UNION ALL
SELECT 'monthly_model_series', count(*), sum(amount)::DECIMAL(29,4) FROM ({MONTHLY_MODEL_SERIES})
UNION ALL SELECT 'target_mail', count(*), NULL FROM ({TARGET_MAIL})
UNION ALL SELECT 'basket_orders', count(*), NULL FROM ({BASKET_ORDERS})
UNION ALL SELECT 'basket_lines', count(*), NULL FROM ({BASKET_LINES})
"""


def current_lines_sql(condition: str = "true") -> str:
    """Return SQL for each line's latest revision among rows matching ``condition``, unless cancelled."""
    return f"""
    SELECT * FROM (
        SELECT * FROM fact_internet_sales WHERE {condition}
        QUALIFY row_number() OVER (
            PARTITION BY sales_order_number, sales_order_line_number
            ORDER BY revision_number DESC) = 1)
    WHERE order_quantity <> 0
    """


_TOTALS = """
SELECT sum(discount_amount) AS total_discount_amount,
       sum(product_standard_cost)::DECIMAL(29,4) AS total_product_standard_cost,
       sum(total_product_cost)::DECIMAL(29,4) AS total_total_product_cost,
       sum(sales_amount)::DECIMAL(29,4) AS total_sales_amount,
       order_date, customer_key, currency_key, count(*) AS record_count
"""

SALES_TOTALS = f"{_TOTALS} FROM fact_internet_sales GROUP BY ALL"

CURRENT_SALES_TOTALS = f"{_TOTALS} FROM ({current_lines_sql()}) GROUP BY ALL"

TERRITORY_GEOGRAPHY = """
SELECT p.* EXCLUDE (geography_key, sales_territory_key),
       sales_territory_group, sales_territory_region
FROM (SELECT DISTINCT geography_key, city, state_province_code, state_province_name,
             country_region_code, country_region_name, sales_territory_key
      FROM dim_customer WHERE geography_key IS NOT NULL) p
JOIN dim_sales_territory t ON t.sales_territory_key = p.sales_territory_key
"""

FISCAL_SALES_ROLLUP = f"""
SELECT (3 - grouping(fiscal_year) - grouping(category) - grouping(subcategory))::INT AS detail_level,
       fiscal_year, category, subcategory, count(DISTINCT sales_order_number) AS order_count,
       sum(order_quantity)::BIGINT AS quantity, sum(sales_amount)::DECIMAL(29,4) AS sales_amount,
       sum(l.sales_amount - total_product_cost)::DECIMAL(29,4) AS margin
FROM (SELECT *, upper(rtrim(category_name, ' ')) AS category,
             upper(rtrim(subcategory_name, ' ')) AS subcategory
      FROM ({QUALIFYING_LINES})) l
GROUP BY ROLLUP (fiscal_year, category, subcategory)
HAVING count(*) > 0
"""

TOP_MODELS_BY_SEGMENT = f"""
SELECT fiscal_year, region, income_group,
       row_number() OVER (PARTITION BY fiscal_year, region, income_group
                          ORDER BY amount DESC, name)::INT AS model_rank,
       name AS model, amount, quantity
FROM (SELECT fiscal_year, region, income_group, upper(rtrim(model, ' ')) AS name,
             sum(amount)::DECIMAL(29,4) AS amount, sum(quantity)::BIGINT AS quantity
      FROM ({SALES_FEATURES}) GROUP BY ALL)
QUALIFY model_rank <= 5
"""

SHIPPING_TIMELINESS = f"""
SELECT sales_territory_key, sales_territory_region, order_date_key // 100 AS order_month,
       count(*) AS line_count, count(shipped) AS shipped_count,
       count(*) FILTER (due < shipped) AS late_count,
       avg(shipped - day) AS mean_days_to_ship, max(shipped - day)::INT AS max_days_to_ship
FROM (SELECT *, {date_from_key_sql("ship_date_key")} AS shipped, {date_from_key_sql("due_date_key")} AS due
      FROM ({DATED_SALES}))
JOIN dim_sales_territory USING (sales_territory_key)
GROUP BY ALL
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH purchases AS (
    SELECT customer_key, extended_amount, year(day)::INT AS order_year,
           min(year(day)::INT) OVER (PARTITION BY customer_key) AS cohort_year
    FROM ({DATED_SALES}) WHERE customer_key IN (SELECT customer_key FROM dim_customer)),
cohorts AS (
    SELECT cohort_year, count(DISTINCT customer_key) AS cohort_size FROM purchases GROUP BY ALL)
SELECT cohort_year, order_year - cohort_year AS years_since, cohort_size,
       count(DISTINCT customer_key) AS active_customers,
       count(DISTINCT customer_key) / cohort_size AS retention,
       sum(extended_amount)::DECIMAL(29,4) AS amount
FROM purchases JOIN cohorts USING (cohort_year)
GROUP BY cohort_year, order_year, cohort_size
"""

SALES_MONTH_RESTATEMENTS = """
WITH revisions AS (
    SELECT DISTINCT *, date_trunc('month', order_date) + INTERVAL 1 MONTH AS closed_at
    FROM fact_internet_sales),
judged AS (
    SELECT r.*,
           r.order_quantity <> 0 AND NOT EXISTS (
               SELECT 1 FROM revisions h
               WHERE h.sales_order_number = r.sales_order_number
                 AND h.sales_order_line_number = r.sales_order_line_number
                 AND h.revision_number > r.revision_number) AS is_final,
           r.order_quantity <> 0 AND r.recorded_at < r.closed_at AND NOT EXISTS (
               SELECT 1 FROM revisions h
               WHERE h.sales_order_number = r.sales_order_number
                 AND h.sales_order_line_number = r.sales_order_line_number
                 AND h.revision_number > r.revision_number
                 AND h.recorded_at < r.closed_at) AS is_closing
    FROM revisions r WHERE r.order_date IS NOT NULL)
SELECT *, (final_amount - closing_amount)::DECIMAL(29,4) AS restated_amount
FROM (SELECT strftime(order_date, '%Y%m')::INT AS order_month, currency_key,
             count(*) FILTER (is_closing) AS closing_lines,
             coalesce(sum(sales_amount) FILTER (is_closing), 0)::DECIMAL(29,4) AS closing_amount,
             count(*) FILTER (is_final) AS final_lines,
             coalesce(sum(sales_amount) FILTER (is_final), 0)::DECIMAL(29,4) AS final_amount
      FROM judged GROUP BY ALL)
"""

SALES_BY_FISCAL_DAY = f"""
WITH lines AS ({current_lines_sql()}),
keys AS (SELECT unnest([order_date_key, due_date_key, ship_date_key]) AS key FROM fact_internet_sales),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS full_date
    FROM (SELECT {date_from_key_sql("key")} AS day FROM keys)),
calendar AS (
    SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date,
           year(full_date + INTERVAL 3 MONTH)::INT AS fiscal_year,
           ((quarter(full_date + INTERVAL 3 MONTH) + 1) // 2)::INT AS fiscal_semester,
           quarter(full_date + INTERVAL 3 MONTH)::INT AS fiscal_quarter
    FROM days),
booked AS (
    SELECT *,
           (SELECT coalesce(sum(sales_amount), 0) FROM lines WHERE order_date_key = date_key)
               ::DECIMAL(29,4) AS ordered_amount,
           (SELECT coalesce(sum(sales_amount), 0) FROM lines WHERE due_date_key = date_key)
               ::DECIMAL(29,4) AS due_amount,
           (SELECT coalesce(sum(sales_amount), 0) FROM lines WHERE ship_date_key = date_key)
               ::DECIMAL(29,4) AS shipped_amount
    FROM calendar)
SELECT *, (sum(ordered_amount) OVER (PARTITION BY fiscal_year ORDER BY full_date))::DECIMAL(29,4)
              AS ordered_year_to_date
FROM booked
"""
