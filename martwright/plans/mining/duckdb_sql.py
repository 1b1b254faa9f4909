"""DuckDB reference queries for the exact mining results, using the jobs' default parameters."""

from martwright.plans.sales.duckdb_sql import MONTHLY_MODEL_SERIES, SALES_FEATURES

_LINES = f"""
lines AS (
    SELECT order_number, line_number, customer_key, upper(rtrim(model, ' ')) AS model
    FROM ({SALES_FEATURES}) WHERE fiscal_year = 2008)
"""

_BASKETS = f"""
{_LINES},
items AS (SELECT DISTINCT order_number, model FROM lines),
total AS (SELECT count(DISTINCT order_number) AS baskets FROM items)
"""

_FREQUENT_SETS = f"""
{_BASKETS},
contained AS (
    SELECT [model] AS models FROM items
    UNION ALL
    SELECT [a.model, b.model] FROM items a JOIN items b USING (order_number) WHERE a.model < b.model
    UNION ALL
    SELECT [a.model, b.model, c.model]
    FROM items a JOIN items b USING (order_number) JOIN items c USING (order_number)
    WHERE a.model < b.model AND b.model < c.model),
frequent AS (
    SELECT models, count(*) AS basket_count, count(*) / (FROM total) AS support
    FROM contained GROUP BY models HAVING count(*) >= 3 AND count(*) * 500 >= (FROM total))
"""

FREQUENT_ITEMSETS = f"""
WITH {_FREQUENT_SETS}
SELECT models[1] AS model_1, models[2] AS model_2, models[3] AS model_3,
       len(models)::INT AS set_size, basket_count, support
FROM frequent
"""

ASSOCIATION_RULES = f"""
WITH {_FREQUENT_SETS}
SELECT cause.models[1] AS if_model_1, cause.models[2] AS if_model_2, then_model, whole.basket_count,
       whole.basket_count / cause.basket_count AS confidence, confidence / effect.support AS lift
FROM (SELECT *, unnest(models) AS then_model FROM frequent) whole
JOIN frequent cause ON cause.models = [m FOR m IN whole.models IF m <> then_model]
JOIN frequent effect ON effect.models = [then_model]
WHERE confidence >= 0.25
"""

RECOMMENDATIONS = f"""
WITH {_BASKETS},
associated AS (
    SELECT a.model AS owned, b.model AS offered,
           count(*) / (SELECT count(*) FROM items i WHERE i.model = a.model) AS confidence
    FROM items a JOIN items b USING (order_number) WHERE a.model <> b.model
    GROUP BY a.model, b.model HAVING count(*) >= 3),
owners AS (SELECT DISTINCT customer_key, model FROM lines)
SELECT o.customer_key,
       row_number() OVER (PARTITION BY o.customer_key ORDER BY max(confidence) DESC, offered)::INT
           AS model_rank,
       offered AS model, max(confidence) AS score
FROM owners o JOIN associated ON owned = o.model
ANTI JOIN owners has ON has.customer_key = o.customer_key AND has.model = offered
GROUP BY o.customer_key, offered
QUALIFY model_rank <= 3
"""

TRANSITIONS = f"""
WITH {_LINES},
sequences AS (
    SELECT list(model ORDER BY line_number, model) AS models
    FROM (SELECT DISTINCT order_number, line_number, model FROM lines) GROUP BY order_number)
SELECT from_model, to_model, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_model) AS probability
FROM (SELECT unnest([NULL] || models) AS from_model, unnest(models || [NULL]) AS to_model
      FROM sequences)
GROUP BY from_model, to_model
"""

FILLED_MODEL_SERIES = f"""
WITH series AS (SELECT * FROM ({MONTHLY_MODEL_SERIES}) WHERE model_region IS NOT NULL),
calendar AS (
    SELECT model_region,
           unnest(generate_series(min(reporting_date), (SELECT max(reporting_date) FROM series),
                                  INTERVAL 1 MONTH)) AS reporting_date
    FROM series GROUP BY model_region),
filled AS (
    SELECT model_region, strftime(reporting_date, '%Y%m')::INT AS time_index,
           coalesce(quantity, 0) AS quantity, coalesce(amount, 0)::DECIMAL(29,4) AS amount,
           series.time_index IS NULL AS is_filled
    FROM calendar LEFT JOIN series USING (model_region, reporting_date))
SELECT *, avg(quantity) OVER (in_time ROWS 2 PRECEDING) AS quantity_mean_3,
       lag(quantity, 12) OVER in_time AS quantity_year_ago
FROM filled
WINDOW in_time AS (PARTITION BY model_region ORDER BY time_index)
"""
