"""Reference SQL for the sales fact and KPI operators, for the default as-of instant.

Each constant states in plain SQL (DuckDB dialect, over the shop tables
registered as views under their own names) what one operator returns for
``T = 2024-12-30 00:00 UTC``.  The tests run them next to the Spark plans and
compare the results row by row; they are a specification, not an execution
path.  Timestamps are compared as UTC wall-clock values.
"""

from __future__ import annotations

T = "TIMESTAMP '2024-12-30 00:00:00'"


def _div2(num: str, den: str) -> str:
    """``num / den`` rounded half-up to 2 places in exact integer arithmetic; NULL when ``den`` is 0.

    ``num`` has at most 2 decimals, ``den`` is a whole number.  DuckDB divides
    decimals in floating point, which can round an exact ...5 the wrong way.
    """
    return (
        f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL THEN NULL ELSE CAST(sign({num}) * "
        f"((CAST(abs({num}) * 100 AS HUGEINT) * 2 + ({den})) // (2 * ({den}))) AS DECIMAL(38,0)) * 0.01 END)"
    )


def _ratio2(num: str, den: str) -> str:
    """``num / den`` of two money values, rounded half-up to 2 places."""
    return _div2(f"CAST(({num}) * 100 AS HUGEINT)", f"CAST(({den}) * 100 AS HUGEINT)")


# Current line versions, known customers, paid statuses, before T.
SALES_CTE = f"""
WITH current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1
),
known_lines AS (
    SELECT * FROM current_lines WHERE customer_id IN (SELECT user_id FROM users)
),
paid AS (
    SELECT * FROM known_lines
    WHERE timezone('UTC', "timestamp") < {T}
      AND upper(status) IN ('PAID', 'PARTIALLY_PAID', 'PARTIALLY_REFUNDED')
),
sales AS (
    SELECT id, order_id, customer_id, product_ex_id, qty,
           timezone('UTC', "timestamp") AS "timestamp",
           CAST(coalesce(line_value_including_tax, line_value_excluding_tax, 0) * coalesce(qty, 1) AS DECIMAL(38,2))
               AS total_value,
           CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week_date
    FROM paid
)
"""

LINE_COLUMNS = (
    'id, order_id, customer_id, product_ex_id, qty, timezone(\'UTC\', "timestamp") AS "timestamp", status, '
    "line_value_excluding_tax, line_value_including_tax"
)

KNOWN_CUSTOMER_LINES_SQL = SALES_CTE + f"SELECT {LINE_COLUMNS} FROM known_lines"

PAID_LINES_SQL = SALES_CTE + f"SELECT {LINE_COLUMNS} FROM paid"

LINE_REVENUE_SQL = SALES_CTE + "SELECT * FROM sales"

LAND_ORDER_LINES_SQL = """
SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', created) AS created,
                  timezone('UTC', updated) AS updated)
FROM order_lines
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1
"""

LAND_USERS_SQL = """
SELECT DISTINCT * REPLACE (timezone('UTC', created) AS created, timezone('UTC', updated) AS updated)
FROM users
"""

TRAILING_SALES_SQL = SALES_CTE + f"""
SELECT CAST(coalesce(sum(total_value), 0) AS DECIMAL(38,2)) AS all_time,
       CAST(coalesce(sum(total_value) FILTER (WHERE "timestamp" >= {T} - INTERVAL 1 YEAR), 0) AS DECIMAL(38,2)) AS last_year,
       CAST(coalesce(sum(total_value) FILTER (WHERE "timestamp" >= {T} - INTERVAL 7 DAY), 0) AS DECIMAL(38,2)) AS last_7_days,
       CAST(coalesce(sum(total_value) FILTER (WHERE "timestamp" >= {T} - INTERVAL 24 HOUR), 0) AS DECIMAL(38,2)) AS last_1_day
FROM sales
"""

TRAILING_ORDER_VALUE_SQL = SALES_CTE + f"""
, w AS (
    SELECT count(DISTINCT order_id) FILTER (WHERE "timestamp" >= {T} - INTERVAL 1 YEAR) AS oy,
           count(DISTINCT order_id) FILTER (WHERE "timestamp" >= {T} - INTERVAL 7 DAY) AS o7,
           count(DISTINCT order_id) FILTER (WHERE "timestamp" >= {T} - INTERVAL 24 HOUR) AS o1,
           coalesce(sum(total_value) FILTER (WHERE "timestamp" >= {T} - INTERVAL 1 YEAR), 0) AS ry,
           coalesce(sum(total_value) FILTER (WHERE "timestamp" >= {T} - INTERVAL 7 DAY), 0) AS r7,
           coalesce(sum(total_value) FILTER (WHERE "timestamp" >= {T} - INTERVAL 24 HOUR), 0) AS r1
    FROM sales
)
SELECT oy AS orders_year, o7 AS orders_7_days, o1 AS orders_1_day,
       CAST(coalesce({_div2('ry', 'oy')}, 0) AS DECIMAL(38,2)) AS aov_year,
       CAST(coalesce({_div2('r7', 'o7')}, 0) AS DECIMAL(38,2)) AS aov_7_days,
       CAST(coalesce({_div2('r1', 'o1')}, 0) AS DECIMAL(38,2)) AS aov_1_day
FROM w
"""

AVERAGE_DAILY_SALES_SQL = SALES_CTE + f"""
, d AS (
    SELECT CAST("timestamp" AS DATE) AS day, sum(total_value) AS revenue
    FROM sales WHERE "timestamp" >= {T} - INTERVAL 7 DAY GROUP BY 1
)
SELECT CAST(coalesce({_div2('sum(revenue)', 'count(*)')}, 0) AS DECIMAL(38,2)) AS avg_daily_sales FROM d
"""

WEEKLY_SALES_SQL = SALES_CTE + """
SELECT week_date,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(qty), 0) AS BIGINT) AS items,
       CAST(sum(total_value) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT product_ex_id) AS products
FROM sales GROUP BY week_date
"""

# L is the Monday of T - 7 days: DATE '2024-12-23'.
DENSE_WEEKS_CTE = WEEKLY_SALES_SQL.replace("SELECT week_date,\n", ", weekly AS (\nSELECT week_date,\n", 1) + """
), bounds AS (
    SELECT CASE WHEN min(week_date) IS NULL OR min(week_date) > DATE '2024-12-23'
                THEN DATE '2024-12-23' - INTERVAL 51 WEEK
                ELSE greatest(min(week_date), DATE '2024-12-23' - INTERVAL 51 WEEK) END AS first_week
    FROM sales
), spine AS (
    SELECT CAST(unnest(generate_series(CAST(first_week AS TIMESTAMP), TIMESTAMP '2024-12-23', INTERVAL 7 DAY)) AS DATE)
           AS week_date
    FROM bounds
), dense AS (
    SELECT s.week_date,
           CAST(coalesce(w.orders, 0) AS BIGINT) AS orders,
           CAST(coalesce(w.customers, 0) AS BIGINT) AS customers,
           CAST(coalesce(w.items, 0) AS BIGINT) AS items,
           CAST(coalesce(w.revenue, 0) AS DECIMAL(38,2)) AS revenue,
           CAST(coalesce(w.products, 0) AS BIGINT) AS products
    FROM spine s LEFT JOIN weekly w USING (week_date)
)
"""

DENSE_WEEKS_SQL = DENSE_WEEKS_CTE + "SELECT * FROM dense"

LAST_WEEK_SUMMARY_SQL = DENSE_WEEKS_CTE + f"""
SELECT week_date, orders, customers, revenue,
       CAST(coalesce({_div2('revenue', 'orders')}, 0) AS DECIMAL(38,2)) AS aov
FROM dense WHERE week_date = DATE '2024-12-23'
"""

YEARLY_ORDER_VALUE_SQL = DENSE_WEEKS_CTE + f"""
SELECT CAST(coalesce({_div2('sum(revenue)', 'sum(orders)')}, 0) AS DECIMAL(38,2)) AS aov FROM dense
"""

RECENT_WEEK_RANKING_SQL = DENSE_WEEKS_CTE + """
, recent AS (SELECT * FROM dense ORDER BY week_date DESC LIMIT 20)
SELECT week_date, revenue,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS position,
       week_date = (SELECT max(week_date) FROM recent) AS is_latest
FROM recent
"""

NEW_VS_RETURNING_SQL = SALES_CTE + """
, c AS (
    SELECT customer_id, min("timestamp") AS first_ts,
           bool_or("timestamp" >= TIMESTAMP '2024-12-23' AND "timestamp" < TIMESTAMP '2024-12-30') AS in_week
    FROM sales GROUP BY customer_id
), n AS (
    SELECT count(*) FILTER (WHERE in_week) AS customers,
           count(*) FILTER (WHERE first_ts >= TIMESTAMP '2024-12-23' AND first_ts < TIMESTAMP '2024-12-30')
               AS new_customers
    FROM c
)
SELECT customers, new_customers, customers - new_customers AS returning_customers,
       coalesce(100.0 * new_customers / nullif(customers, 0), 0) AS new_percent,
       100 - coalesce(100.0 * new_customers / nullif(customers, 0), 0) AS returning_percent
FROM n
"""

CUSTOMER_SPEND_CTE = SALES_CTE + f"""
, spend AS (
    SELECT customer_id,
           count(DISTINCT order_id) AS orders,
           CAST(sum(total_value) AS DECIMAL(38,2)) AS lifetime,
           CAST(coalesce(sum(total_value) FILTER (WHERE "timestamp" >= {T} - INTERVAL 1 YEAR), 0) AS DECIMAL(38,2)) AS spend_1y,
           CAST(coalesce(sum(total_value) FILTER (WHERE "timestamp" >= {T} - INTERVAL 90 DAY), 0) AS DECIMAL(38,2)) AS spend_90d,
           CAST(coalesce(sum(total_value) FILTER (WHERE "timestamp" >= {T} - INTERVAL 60 DAY), 0) AS DECIMAL(38,2)) AS spend_60d,
           CAST(coalesce(sum(total_value) FILTER (WHERE "timestamp" >= {T} - INTERVAL 30 DAY), 0) AS DECIMAL(38,2)) AS spend_30d
    FROM sales GROUP BY customer_id
), status AS (
    SELECT customer_id, spend_90d > 0 AS active,
           lifetime > spend_1y AND spend_1y > spend_60d AND spend_60d = 0 AS at_risk
    FROM spend
)
"""

CUSTOMER_SPEND_SQL = CUSTOMER_SPEND_CTE + "SELECT * FROM spend"

CUSTOMER_STATUS_SQL = CUSTOMER_SPEND_CTE + "SELECT * FROM status"

FIRST_ORDER_SQL = SALES_CTE + """
SELECT customer_id, arg_min(order_id, ("timestamp", id)) AS first_order_id, min("timestamp") AS first_purchase
FROM sales GROUP BY customer_id
"""

CUSTOMER_TENURE_CTE = SALES_CTE + f"""
, tenure0 AS (
    SELECT customer_id, min("timestamp") AS first_purchase,
           greatest(min("timestamp"), {T} - INTERVAL 5 YEAR) AS tenure_start
    FROM sales GROUP BY customer_id
), tenure AS (
    SELECT *, CAST(date_diff('day', CAST(tenure_start AS DATE), DATE '2024-12-30') AS INTEGER) AS span_days
    FROM tenure0
), cuts AS (
    SELECT customer_id, first_purchase, tenure_start, span_days,
           CAST(DATE '2024-12-30' - CAST(floor(span_days * 3 / 4.0) AS INTEGER) AS TIMESTAMP) AS cut_1,
           CAST(DATE '2024-12-30' - CAST(floor(span_days * 2 / 4.0) AS INTEGER) AS TIMESTAMP) AS cut_2,
           CAST(DATE '2024-12-30' - CAST(floor(span_days * 1 / 4.0) AS INTEGER) AS TIMESTAMP) AS cut_3
    FROM tenure
)
"""

CUSTOMER_TENURE_SQL = CUSTOMER_TENURE_CTE + "SELECT * FROM cuts"

CUSTOMER_LOYALTY_SQL = CUSTOMER_TENURE_CTE + f"""
, slices AS (
    SELECT s.customer_id,
           count(DISTINCT order_id) FILTER (WHERE "timestamp" >= tenure_start AND "timestamp" < cut_1) AS n1,
           count(DISTINCT order_id) FILTER (WHERE "timestamp" >= cut_1 AND "timestamp" < cut_2) AS n2,
           count(DISTINCT order_id) FILTER (WHERE "timestamp" >= cut_2 AND "timestamp" < cut_3) AS n3,
           count(DISTINCT order_id) FILTER (WHERE "timestamp" >= cut_3 AND "timestamp" < {T}) AS n4
    FROM sales s JOIN cuts c USING (customer_id) GROUP BY s.customer_id
)
SELECT customer_id, n1, n2, n3, n4, (n1 + n3 > 0) AND (n2 + n4 > 0) AS loyal FROM slices
"""

VALUE_SEGMENTS_CTE = CUSTOMER_SPEND_CTE + """
, ranked AS (
    SELECT customer_id, lifetime,
           CASE WHEN count(*) OVER () = 1 THEN 0.0
                ELSE (rank() OVER (ORDER BY lifetime) - 1) / (count(*) OVER () - 1.0) END AS spend_rank
    FROM spend
), segments AS (
    SELECT *, CASE WHEN spend_rank > 0.75 THEN 'HIGH_VALUE' WHEN spend_rank < 0.25 THEN 'LOW_VALUE'
                   ELSE 'AVERAGE_VALUE' END AS segment
    FROM ranked
), members AS (
    SELECT g.segment, s.* FROM segments g JOIN spend s USING (customer_id) JOIN status t USING (customer_id)
    WHERE t.active
)
"""

VALUE_SEGMENTS_SQL = VALUE_SEGMENTS_CTE + "SELECT customer_id, lifetime, spend_rank, segment FROM segments"

SEGMENT_PROFILE_SQL = VALUE_SEGMENTS_CTE + f"""
, spine AS (SELECT unnest(['HIGH_VALUE', 'AVERAGE_VALUE', 'LOW_VALUE']) AS segment)
SELECT spine.segment,
       count(m.customer_id) AS members,
       count(m.customer_id) FILTER (WHERE m.orders = 1) AS one_order_members,
       CAST(coalesce(sum(m.orders), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(m.lifetime), 0) AS DECIMAL(38,2)) AS lifetime_spend,
       CAST(coalesce(sum(m.spend_1y), 0) AS DECIMAL(38,2)) AS year_spend,
       CAST(coalesce({_div2('sum(m.lifetime)', 'count(m.customer_id)')}, 0) AS DECIMAL(38,2)) AS average_spend,
       CAST(coalesce(round(avg(CAST(m.lifetime AS DECIMAL(38,10)) / m.orders), 2), 0) AS DECIMAL(38,2))
           AS average_order_value
FROM spine LEFT JOIN members m USING (segment)
GROUP BY spine.segment
"""

PRODUCT_RANKING_SQL = SALES_CTE + """
, agg AS (
    SELECT product_ex_id, CAST(sum(qty) AS BIGINT) AS quantity, CAST(sum(total_value) AS DECIMAL(38,2)) AS revenue
    FROM sales
    WHERE "timestamp" >= TIMESTAMP '2024-12-23' AND "timestamp" < TIMESTAMP '2024-12-30'
    GROUP BY product_ex_id
)
SELECT a.product_ex_id, p.name, a.quantity, a.revenue,
       CAST(row_number() OVER (ORDER BY a.quantity DESC NULLS LAST, a.revenue DESC,
                               a.product_ex_id ASC NULLS LAST) AS INTEGER) AS position
FROM agg a LEFT JOIN products p ON a.product_ex_id = p.product_id
"""

FIRST_PURCHASE_VALUE_SQL = SALES_CTE + """
, w AS (
    SELECT * FROM sales WHERE "timestamp" >= TIMESTAMP '2024-12-23' AND "timestamp" < TIMESTAMP '2024-12-30'
), firsts AS (
    SELECT product_ex_id, customer_id, arg_min(total_value, ("timestamp", id)) AS v
    FROM w GROUP BY product_ex_id, customer_id
)
SELECT product_ex_id, CAST(sum(v) AS DECIMAL(38,2)) AS first_purchase_value FROM firsts GROUP BY product_ex_id
"""

WORD_CLOUD_SQL = PRODUCT_RANKING_SQL.replace("\nSELECT a.product_ex_id, p.name", "\n, ranking AS (\nSELECT a.product_ex_id, p.name", 1) + r"""
), pieces AS (
    SELECT product_ex_id, revenue, unnest(string_split(name, ' ')) AS piece FROM ranking WHERE name IS NOT NULL
), terms AS (
    SELECT product_ex_id, revenue, lower(regexp_replace(piece, '[^\pL]', '', 'g')) AS term FROM pieces
), lex AS (
    SELECT form, min(lemma) AS lemma FROM lexicon GROUP BY form
), lemmas AS (
    SELECT coalesce(l.lemma, t.term) AS lemma, t.revenue
    FROM terms t LEFT JOIN lex l ON t.term = l.form
    WHERE length(t.term) >= 4
), stops AS (
    SELECT DISTINCT lower(trim(word)) AS w FROM stop_words WHERE word IS NOT NULL AND trim(word) <> ''
)
SELECT lemma, CAST(sum(revenue) AS DECIMAL(38,2)) AS value
FROM lemmas WHERE lemma NOT IN (SELECT w FROM stops)
GROUP BY lemma
"""


RANKING_CTE = SALES_CTE + """
, this_week AS (
    SELECT a.product_ex_id, p.name, a.quantity, a.revenue,
           row_number() OVER (ORDER BY a.quantity DESC NULLS LAST, a.revenue DESC, a.product_ex_id ASC NULLS LAST)
               AS position
    FROM (SELECT product_ex_id, CAST(sum(qty) AS BIGINT) AS quantity, CAST(sum(total_value) AS DECIMAL(38,2)) AS revenue
          FROM sales WHERE "timestamp" >= TIMESTAMP '2024-12-23' AND "timestamp" < TIMESTAMP '2024-12-30'
          GROUP BY product_ex_id) a
    LEFT JOIN products p ON a.product_ex_id = p.product_id
), week_before AS (
    SELECT a.product_ex_id,
           row_number() OVER (ORDER BY a.quantity DESC NULLS LAST, a.revenue DESC, a.product_ex_id ASC NULLS LAST)
               AS position
    FROM (SELECT product_ex_id, sum(qty) AS quantity, sum(total_value) AS revenue
          FROM sales WHERE "timestamp" >= TIMESTAMP '2024-12-16' AND "timestamp" < TIMESTAMP '2024-12-23'
          GROUP BY product_ex_id) a
), movers AS (
    SELECT CAST(t.position AS INTEGER) AS position, t.product_ex_id, coalesce(t.name, 'Unknown') AS name,
           t.quantity, t.revenue, CAST(coalesce(b.position, 0) AS INTEGER) AS previous_position,
           CAST(b.position - t.position AS INTEGER) AS change,
           CASE WHEN b.position IS NULL THEN 'New'
                WHEN b.position - t.position > 0 THEN '+' || CAST(b.position - t.position AS VARCHAR)
                ELSE CAST(b.position - t.position AS VARCHAR) END AS change_label
    FROM this_week t LEFT JOIN week_before b ON t.product_ex_id IS NOT DISTINCT FROM b.product_ex_id
    WHERE t.position <= 10
)
"""

TOP_MOVERS_SQL = RANKING_CTE + "SELECT * FROM movers"

MOVERS_TABLE_SQL = RANKING_CTE + """
SELECT 'TOP' AS kind, * FROM movers
UNION ALL
SELECT 'OTHER', 0, NULL, 'Other', CAST(coalesce(sum(quantity) FILTER (WHERE position > 10), 0) AS BIGINT),
       CAST(coalesce(sum(revenue) FILTER (WHERE position > 10), 0) AS DECIMAL(38,2)), 0, NULL, NULL
FROM this_week
UNION ALL
SELECT 'TOTAL', 0, NULL, 'Total', CAST(coalesce(sum(quantity), 0) AS BIGINT),
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)), 0, NULL, NULL
FROM this_week
"""


def _repeat_cte(name: str, start: str, end: str, source: str) -> str:
    return f"""
, {name}_pairs AS (
    SELECT product_ex_id, customer_id, arg_min(total_value, ("timestamp", id)) AS first_value,
           sum(total_value) AS revenue
    FROM {source} WHERE "timestamp" >= TIMESTAMP '{start}' AND "timestamp" < TIMESTAMP '{end}'
    GROUP BY product_ex_id, customer_id
), {name}_orders AS (
    SELECT product_ex_id, count(DISTINCT order_id) AS orders
    FROM {source} WHERE "timestamp" >= TIMESTAMP '{start}' AND "timestamp" < TIMESTAMP '{end}'
    GROUP BY product_ex_id
), {name}_agg AS (
    SELECT p.product_ex_id, o.orders, count(*) AS customers, CAST(sum(p.revenue) AS DECIMAL(38,2)) AS revenue,
           sum(p.first_value) AS fpv
    FROM {name}_pairs p JOIN {name}_orders o ON p.product_ex_id IS NOT DISTINCT FROM o.product_ex_id
    GROUP BY p.product_ex_id, o.orders
), {name} AS (
    SELECT a.product_ex_id, pr.name, a.orders, a.customers, a.orders - a.customers AS repeats,
           (a.orders - a.customers) * (100.0 / a.orders) AS repeat_percent, a.revenue,
           CAST(a.revenue - a.fpv AS DECIMAL(38,2)) AS repeat_value
    FROM {name}_agg a LEFT JOIN products pr ON a.product_ex_id = pr.product_id
), {name}_ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY repeat_percent DESC, repeat_value DESC,
                                      product_ex_id ASC NULLS LAST) AS INTEGER) AS position
    FROM {name}
)
"""


REPEAT_PURCHASES_SQL = (
    SALES_CTE
    + _repeat_cte("rp", "2024-12-23 00:00:00", "2024-12-30 00:00:00", "sales")
    + "SELECT * FROM rp_ranked"
)

SUBSCRIPTION_OPPORTUNITIES_SQL = (
    SALES_CTE
    + ", known_sales AS (SELECT * FROM sales WHERE product_ex_id IN (SELECT product_id FROM products))"
    + _repeat_cte("cur", "2024-09-30 00:00:00", "2024-12-30 00:00:00", "known_sales")
    + _repeat_cte("prev", "2024-09-23 00:00:00", "2024-12-23 00:00:00", "sales")
    + """
, top AS (
    SELECT c.position, c.product_ex_id AS product_id, c.name, c.repeat_percent, c.repeat_value,
           CAST(coalesce(p.position, 0) AS INTEGER) AS previous_position,
           CAST(p.position - c.position AS INTEGER) AS change,
           CASE WHEN p.position IS NULL THEN 'New'
                WHEN p.position - c.position > 0 THEN '+' || CAST(p.position - c.position AS VARCHAR)
                ELSE CAST(p.position - c.position AS VARCHAR) END AS change_label
    FROM cur_ranked c LEFT JOIN prev_ranked p ON c.product_ex_id IS NOT DISTINCT FROM p.product_ex_id
    WHERE c.position <= 10
)
SELECT *, CAST(sum(repeat_value) OVER () AS DECIMAL(38,2)) AS total_repeat_value FROM top
"""
)

CUSTOMER_HEALTH_SQL = CUSTOMER_TENURE_CTE.replace(", tenure0 AS (", CUSTOMER_SPEND_CTE.split("FROM paid\n)\n", 1)[1] + ", tenure0 AS (", 1) + f"""
, loyalty AS (
    SELECT s.customer_id,
           (count(DISTINCT order_id) FILTER (WHERE "timestamp" >= tenure_start AND "timestamp" < cut_1)
            + count(DISTINCT order_id) FILTER (WHERE "timestamp" >= cut_2 AND "timestamp" < cut_3) > 0)
           AND (count(DISTINCT order_id) FILTER (WHERE "timestamp" >= cut_1 AND "timestamp" < cut_2)
            + count(DISTINCT order_id) FILTER (WHERE "timestamp" >= cut_3 AND "timestamp" < {T}) > 0) AS loyal
    FROM sales s JOIN cuts c USING (customer_id) GROUP BY s.customer_id
), joined AS (
    SELECT * FROM spend JOIN status USING (customer_id) JOIN loyalty USING (customer_id)
)
SELECT count(*) FILTER (WHERE active) AS active_customers,
       count(*) FILTER (WHERE at_risk) AS at_risk_customers,
       CAST(coalesce(sum(spend_1y) FILTER (WHERE active), 0) AS DECIMAL(38,2)) AS active_spend_1y,
       CAST(coalesce(sum(spend_1y) FILTER (WHERE at_risk), 0) AS DECIMAL(38,2)) AS at_risk_spend_1y,
       CAST(coalesce(sum(spend_1y), 0) AS DECIMAL(38,2)) AS all_spend_1y,
       CAST(round(100.0 * count(*) FILTER (WHERE at_risk AND loyal) / nullif(count(*) FILTER (WHERE at_risk), 0))
            AS INTEGER) AS loyal_at_risk_percent
FROM joined
"""

WEEKLY_SALES_BY_CATEGORY_SQL = SALES_CTE + """
SELECT p.category, s.week_date,
       count(DISTINCT s.order_id) AS orders,
       count(DISTINCT s.customer_id) AS customers,
       CAST(coalesce(sum(s.qty), 0) AS BIGINT) AS items,
       CAST(sum(s.total_value) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT s.product_ex_id) AS products
FROM sales s LEFT JOIN products p ON s.product_ex_id = p.product_id
GROUP BY p.category, s.week_date
"""

PRODUCT_TERMS_SQL = PRODUCT_RANKING_SQL.replace("\nSELECT a.product_ex_id, p.name", "\n, ranking AS (\nSELECT a.product_ex_id, p.name", 1) + r"""
), pieces AS (
    SELECT product_ex_id, revenue, unnest(string_split(name, ' ')) AS piece,
           unnest(generate_series(1, len(string_split(name, ' ')))) AS part
    FROM ranking WHERE name IS NOT NULL
)
SELECT product_ex_id, CAST(part AS INTEGER) AS part, lower(regexp_replace(piece, '[^\pL]', '', 'g')) AS term, revenue
FROM pieces WHERE length(lower(regexp_replace(piece, '[^\pL]', '', 'g'))) >= 4
"""

DAILY_SALES_CALENDAR_SQL = SALES_CTE + """
, spine AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2024-11-30', TIMESTAMP '2024-12-30', INTERVAL 1 DAY)) AS TIMESTAMP)
           AS bucket_start
), agg AS (
    SELECT date_trunc('day', "timestamp") AS bucket_start, count(*) AS lines, count(DISTINCT order_id) AS orders,
           CAST(sum(total_value) AS DECIMAL(38,2)) AS revenue
    FROM sales WHERE "timestamp" >= TIMESTAMP '2024-11-30' GROUP BY 1
)
SELECT strftime(s.bucket_start, '%Y-%m-%d') AS bucket, s.bucket_start,
       CAST(date_diff('day', DATE '1970-01-01', CAST(s.bucket_start AS DATE)) AS INTEGER) AS epoch_day,
       CAST(day(s.bucket_start) AS VARCHAR)
         || CASE WHEN day(s.bucket_start) % 100 BETWEEN 11 AND 13 THEN 'th'
                 WHEN day(s.bucket_start) % 10 = 1 THEN 'st' WHEN day(s.bucket_start) % 10 = 2 THEN 'nd'
                 WHEN day(s.bucket_start) % 10 = 3 THEN 'rd' ELSE 'th' END
         || ' ' || strftime(s.bucket_start, '%B') AS day_label,
       CAST(1 + ceil(date_diff('day', make_date(year(s.bucket_start), 1, 1), CAST(s.bucket_start AS DATE)) / 7.0)
            AS INTEGER) AS fiscal_week,
       CAST(coalesce(a.lines, 0) AS BIGINT) AS lines, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM spine s LEFT JOIN agg a USING (bucket_start)
"""

HOURLY_SALES_CALENDAR_SQL = SALES_CTE + """
, spine AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2024-12-29 00:00:00', TIMESTAMP '2024-12-30 00:00:00', INTERVAL 1 HOUR))
                AS TIMESTAMP) AS bucket_start
), agg AS (
    SELECT date_trunc('hour', "timestamp") AS bucket_start, count(*) AS lines, count(DISTINCT order_id) AS orders,
           CAST(sum(total_value) AS DECIMAL(38,2)) AS revenue
    FROM sales WHERE "timestamp" >= TIMESTAMP '2024-12-29 00:00:00' GROUP BY 1
)
SELECT strftime(s.bucket_start, '%Y-%m-%d-%H') AS bucket, s.bucket_start,
       CAST(date_diff('day', DATE '1970-01-01', CAST(s.bucket_start AS DATE)) AS INTEGER) AS epoch_day,
       CAST(day(s.bucket_start) AS VARCHAR)
         || CASE WHEN day(s.bucket_start) % 100 BETWEEN 11 AND 13 THEN 'th'
                 WHEN day(s.bucket_start) % 10 = 1 THEN 'st' WHEN day(s.bucket_start) % 10 = 2 THEN 'nd'
                 WHEN day(s.bucket_start) % 10 = 3 THEN 'rd' ELSE 'th' END
         || ' ' || strftime(s.bucket_start, '%B') AS day_label,
       CAST(1 + ceil(date_diff('day', make_date(year(s.bucket_start), 1, 1), CAST(s.bucket_start AS DATE)) / 7.0)
            AS INTEGER) AS fiscal_week,
       CAST(coalesce(a.lines, 0) AS BIGINT) AS lines, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM spine s LEFT JOIN agg a USING (bucket_start)
"""

CENTRED_MOVING_AVERAGE_CTE = DENSE_WEEKS_CTE + """
, series AS (
    SELECT week_date, CAST(row_number() OVER (ORDER BY week_date) AS INTEGER) AS x, CAST(revenue AS DOUBLE) AS y
    FROM dense
), rolled AS (
    SELECT *, avg(y) OVER (ORDER BY x ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING) AS rolling FROM series
), smoothed AS (
    SELECT *, avg(rolling) OVER (ORDER BY x ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING) AS centred FROM rolled
), sums AS (
    SELECT count(*) AS n, sum(x) AS sx, sum(centred) AS sc, sum(x * centred) AS sxc, sum(x * x) AS sxx FROM smoothed
), line AS (
    SELECT n,
           CASE WHEN n >= 2 AND n * sxx - sx * sx <> 0 THEN (n * sxc - sx * sc) / (n * sxx - sx * sx) ELSE 0.0 END AS m,
           CASE WHEN n >= 2 AND n * sxx - sx * sx <> 0
                THEN (sc - (n * sxc - sx * sc) / (n * sxx - sx * sx) * sx) / n ELSE 0.0 END AS b
    FROM sums
)
"""

CENTRED_MOVING_AVERAGE_SQL = CENTRED_MOVING_AVERAGE_CTE + "SELECT week_date, x, y, rolling, centred FROM smoothed"

LINEAR_TREND_SQL = CENTRED_MOVING_AVERAGE_CTE + "SELECT CAST(n AS BIGINT) AS n, m, b FROM line"

DETREND_SQL = CENTRED_MOVING_AVERAGE_CTE + """
, d AS (SELECT s.week_date, s.x, s.y, l.m * s.x + l.b AS trend FROM series s, line l)
SELECT week_date, x, y, trend, y - trend AS residual, CASE WHEN trend <> 0 THEN y / trend END AS ratio,
       coalesce(stddev_samp(y - trend) OVER (), 0.0) AS sigma
FROM d
"""


SEASONAL_CTE = CENTRED_MOVING_AVERAGE_CTE + """
, d AS (SELECT s.week_date, s.x, s.y, l.m * s.x + l.b AS trend, s.y - (l.m * s.x + l.b) AS residual FROM series s, line l)
, fitted AS (
    SELECT *, CAST(weekofyear(week_date) AS INTEGER) AS iso_week,
           avg(residual) OVER (PARTITION BY weekofyear(week_date)) AS season,
           coalesce(stddev_samp(residual) OVER (), 0.0) AS sigma
    FROM d
), seasons AS (SELECT DISTINCT iso_week, season FROM fitted)
, sig AS (SELECT DISTINCT sigma FROM fitted)
, steps AS (
    SELECT h, CAST(DATE '2024-12-30' + INTERVAL (7 * (h - 1)) DAY AS DATE) AS week_date
    FROM (SELECT unnest(generate_series(1, 52)) AS h)
), fc AS (
    SELECT CAST(st.h AS INTEGER) AS h, st.week_date,
           round(greatest(l.m * (l.n + st.h) + l.b + coalesce(se.season, 0.0), 0.0), 2) AS forecast
    FROM steps st CROSS JOIN line l
    LEFT JOIN seasons se ON se.iso_week = weekofyear(st.week_date)
), bands AS (
    SELECT fc.h, fc.week_date, fc.forecast,
           round(greatest(fc.forecast - 1.28 * sig.sigma * sqrt(fc.h * (1 + fc.h / l.n)), 0.0), 2) AS lower,
           round(fc.forecast + 1.28 * sig.sigma * sqrt(fc.h * (1 + fc.h / l.n)), 2) AS upper
    FROM fc CROSS JOIN sig CROSS JOIN line l
), shares AS (
    SELECT isodow("timestamp") AS weekday, sum(total_value) AS rev
    FROM sales WHERE "timestamp" >= TIMESTAMP '2024-12-30' - INTERVAL 42 DAY GROUP BY 1
), wd0 AS (
    SELECT CAST(d.weekday AS INTEGER) AS weekday, CAST(DATE '2024-12-30' + INTERVAL (d.weekday - 1) DAY AS DATE) AS day_date,
           CAST(coalesce(s.rev, 0) AS DECIMAL(38,2)) AS share_revenue
    FROM (SELECT unnest(generate_series(1, 7)) AS weekday) d LEFT JOIN shares s USING (weekday)
), wd1 AS (
    SELECT *, CASE WHEN sum(share_revenue) OVER () = 0 THEN 0.0
                   ELSE round(CAST(share_revenue AS DOUBLE) * (SELECT forecast FROM fc WHERE h = 1)
                              / CAST(sum(share_revenue) OVER () AS DOUBLE), 2) END AS day_forecast
    FROM wd0
), weekday AS (SELECT *, sum(day_forecast) OVER () AS week_forecast FROM wd1)
"""

SEASONAL_FIT_SQL = SEASONAL_CTE + "SELECT week_date, iso_week, season, trend + season AS fitted FROM fitted"

WEEKLY_FORECAST_SQL = SEASONAL_CTE + "SELECT * FROM fc"

PREDICTION_INTERVALS_SQL = SEASONAL_CTE + "SELECT * FROM bands"

WEEKDAY_FORECAST_SQL = SEASONAL_CTE + "SELECT * FROM weekday"

FORECAST_RANK_SQL = SEASONAL_CTE + """
, recent AS (SELECT * FROM dense ORDER BY week_date DESC LIMIT 20)
SELECT (SELECT max(week_forecast) FROM weekday) AS week_forecast,
       CAST(least(1 + count(*) FILTER (WHERE CAST(revenue AS DOUBLE) > (SELECT max(week_forecast) FROM weekday)), 20)
            AS INTEGER) AS position
FROM recent
"""

YEAR_OVER_YEAR_SQL = SEASONAL_CTE + """
, base AS (
    SELECT DATE '2024-01-01' AS last_year_week,
           (SELECT CAST(revenue AS DOUBLE) FROM dense WHERE week_date = DATE '2024-01-01') AS last_year_sales,
           (SELECT trend + season FROM fitted WHERE week_date = DATE '2024-01-01') AS last_year_fitted,
           (SELECT max(week_forecast) FROM weekday) AS week_forecast
)
SELECT *,
       CASE WHEN last_year_sales <> 0 THEN round((week_forecast - last_year_sales) / last_year_sales, 2) * 100 END
           AS sales_growth_percent,
       CASE WHEN last_year_fitted <> 0 THEN round(100.0 * week_forecast / last_year_fitted, 2) END
           AS forecast_growth_percent
FROM base
"""

QUARTER_OUTLOOK_SQL = SEASONAL_CTE + """
, quarters AS (
    SELECT * FROM (VALUES (1, DATE '2024-01-01', DATE '2024-04-01'), (2, DATE '2024-04-01', DATE '2024-07-01'),
                          (3, DATE '2024-07-01', DATE '2024-10-01'), (4, DATE '2024-10-01', DATE '2025-01-01'))
             q(quarter, quarter_start, quarter_end)
), points AS (
    SELECT week_date, CAST(revenue AS DOUBLE) AS value FROM dense
    UNION ALL SELECT week_date, forecast FROM fc
), quarter_sums AS (
    SELECT q.quarter, q.quarter_start, q.quarter_end, coalesce(sum(p.value), 0.0) AS value
    FROM quarters q LEFT JOIN points p ON p.week_date >= q.quarter_start AND p.week_date < q.quarter_end
    GROUP BY q.quarter, q.quarter_start, q.quarter_end
)
SELECT CAST(quarter AS INTEGER) AS quarter,
       '2024/2025 - Q' || CAST(quarter AS VARCHAR) || ' (' || strftime(quarter_start, '%b') || ')' AS name,
       quarter_start, value,
       CASE WHEN CAST(quarter_end AS TIMESTAMP) < TIMESTAMP '2024-12-30' THEN 'ACTUAL' ELSE 'FORECAST' END AS status,
       sum(value) OVER () AS year_total
FROM quarter_sums
"""

SEGMENT_CTE = VALUE_SEGMENTS_CTE + f"""
, tenure_start AS (
    SELECT customer_id, greatest(min("timestamp"), {T} - INTERVAL 5 YEAR) AS tenure_start FROM sales GROUP BY 1
), spine AS (SELECT unnest(['HIGH_VALUE', 'AVERAGE_VALUE', 'LOW_VALUE']) AS segment)
, profile AS (
    SELECT spine.segment, count(m.customer_id) AS members,
           count(m.customer_id) FILTER (WHERE m.orders = 1) AS one_order_members,
           CAST(coalesce(sum(m.spend_1y), 0) AS DECIMAL(38,2)) AS year_spend
    FROM spine LEFT JOIN members m USING (segment) GROUP BY spine.segment
), health AS (
    SELECT count(*) FILTER (WHERE active) AS active_customers, sum(spend_1y) AS all_spend_1y
    FROM spend JOIN status USING (customer_id)
), reach AS (
    SELECT m.segment, s.product_ex_id AS product_id, p.name, count(*) AS lines,
           CAST(sum(s.total_value) AS DECIMAL(38,2)) AS revenue, count(DISTINCT s.customer_id) AS buyers
    FROM sales s JOIN members m USING (customer_id) JOIN products p ON s.product_ex_id = p.product_id
    GROUP BY m.segment, s.product_ex_id, p.name
), firsts AS (
    SELECT customer_id, arg_min(order_id, ("timestamp", id)) AS first_order_id FROM sales GROUP BY customer_id
), first_reach AS (
    SELECT m.segment, s.product_ex_id AS product_id, p.name,
           CAST(sum(s.total_value) AS DECIMAL(38,2)) AS revenue, count(DISTINCT s.customer_id) AS buyers
    FROM sales s JOIN firsts f ON s.customer_id = f.customer_id AND s.order_id = f.first_order_id
    JOIN members m ON s.customer_id = m.customer_id JOIN products p ON s.product_ex_id = p.product_id
    GROUP BY m.segment, s.product_ex_id, p.name
)
"""

SEGMENT_SHARES_SQL = SEGMENT_CTE + f"""
SELECT p.segment,
       CAST(CASE WHEN p.members = 0 OR h.active_customers = 0 THEN 0
                 ELSE {_div2('p.members * 100', 'h.active_customers')} END AS DECIMAL(10,2))
           AS active_percent,
       CAST(CASE WHEN p.members = 0 THEN 0
                 ELSE {_div2('p.one_order_members * 100', 'p.members')} END AS DECIMAL(10,2))
           AS one_order_percent,
       CAST(100 - CASE WHEN p.members = 0 THEN 0
                 ELSE {_div2('p.one_order_members * 100', 'p.members')} END AS DECIMAL(10,2))
           AS multi_order_percent,
       CAST(CASE WHEN p.year_spend = 0 OR h.all_spend_1y = 0 THEN 0
                 ELSE {_ratio2('p.year_spend', 'h.all_spend_1y')} * 100 END AS DECIMAL(10,2))
           AS year_spend_percent
FROM profile p CROSS JOIN health h
"""

PURCHASE_CADENCE_SQL = SEGMENT_CTE + f"""
, c AS (
    SELECT spine.segment,
           coalesce(avg(date_diff('microsecond', t.tenure_start, {T}) / 1000000.0 / m.orders), 0.0) AS cadence_seconds
    FROM spine LEFT JOIN members m USING (segment) LEFT JOIN tenure_start t ON m.customer_id = t.customer_id
    GROUP BY spine.segment
), s AS (SELECT *, CAST(floor(cadence_seconds) AS BIGINT) AS secs FROM c)
SELECT segment, cadence_seconds,
       CASE WHEN secs <= 0 THEN ''
            WHEN secs < 60 THEN printf('%d seconds', secs)
            WHEN secs < 3600 THEN printf('%d minutes and %d seconds', secs // 60, secs % 60)
            WHEN secs < 86400 THEN printf('%d hours and %d minutes', secs // 3600, (secs % 3600) // 60)
            ELSE printf('%d days and %d hours', secs // 86400, (secs % 86400) // 3600) END AS label
FROM s
"""

SEGMENT_PRODUCT_REACH_SQL = SEGMENT_CTE + "SELECT segment, product_id, name, lines, revenue, buyers FROM reach"

SEGMENT_TOP_PRODUCTS_SQL = SEGMENT_CTE + f"""
, top_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY buyers DESC, revenue DESC, product_id) AS position
    FROM reach
)
SELECT r.segment, CAST(r.position AS INTEGER) AS position, r.product_id, r.name, r.buyers, r.revenue,
       CAST({_div2('r.buyers * 100', 'p.members')} AS DECIMAL(10,2)) AS purchased_percent
FROM top_ranked r JOIN profile p USING (segment) WHERE r.position <= 5
"""

SEGMENT_LEADING_PURCHASE_SQL = SEGMENT_CTE + f"""
, top_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY buyers DESC, revenue DESC, product_id) AS position
    FROM first_reach
)
SELECT r.segment, r.product_id, r.name, r.buyers, r.revenue,
       CAST({_div2('r.buyers * 100', 'p.members')} AS DECIMAL(10,2)) AS purchased_percent
FROM top_ranked r JOIN profile p USING (segment) WHERE r.position = 1
"""

CLIMBER_AND_FALLER_SQL = RANKING_CTE + """
, c AS (SELECT * FROM movers ORDER BY change DESC NULLS LAST, revenue DESC, product_ex_id LIMIT 1)
, f AS (SELECT * FROM movers ORDER BY change ASC NULLS LAST, revenue ASC, product_ex_id LIMIT 1)
SELECT 'CLIMBER' AS role, product_ex_id, name, position, change, revenue FROM c
UNION ALL
SELECT 'FALLER', product_ex_id, name, position, change, revenue FROM f
"""

LEMMATIZE_TERMS_SQL = PRODUCT_TERMS_SQL.replace(
    "\nSELECT product_ex_id, CAST(part AS INTEGER) AS part,", "\n, terms AS (\nSELECT product_ex_id, CAST(part AS INTEGER) AS part,", 1
) + """
), lex AS (SELECT form, min(lemma) AS lemma FROM lexicon GROUP BY form)
SELECT t.product_ex_id, t.part, t.term, coalesce(l.lemma, t.term) AS lemma, t.revenue
FROM terms t LEFT JOIN lex l ON t.term = l.form
"""

LOCALIZE_ORDERS_SQL = SALES_CTE + r"""
, z AS (
    SELECT p.id, timezone('UTC', p."timestamp") AS ts,
           CASE WHEN cz.zone_label IS NULL
                  OR regexp_replace(regexp_extract(cz.zone_label, '\(([^)]*)\)', 1), '\s', '', 'g') = '' THEN 'UTC'
                ELSE regexp_replace(regexp_extract(cz.zone_label, '\(([^)]*)\)', 1), '\s', '', 'g') END AS zone
    FROM paid p LEFT JOIN country_zones cz ON p.billing_address_country = cz.country
), o AS (
    SELECT *,
           coalesce(TRY_CAST(nullif(regexp_extract(zone, '([+-])(\d{1,2})(?::?(\d{2}))?$', 2), '') AS INTEGER), 0) * 3600
           + coalesce(TRY_CAST(nullif(regexp_extract(zone, '([+-])(\d{1,2})(?::?(\d{2}))?$', 3), '') AS INTEGER), 0) * 60
             AS magnitude,
           regexp_extract(zone, '([+-])(\d{1,2})(?::?(\d{2}))?$', 1) AS sign
    FROM z
)
SELECT id, ts AS "timestamp", zone,
       ts + to_seconds(CASE WHEN sign = '-' THEN -magnitude ELSE magnitude END) AS local_time,
       CAST(greatest(floor(date_diff('microsecond', ts, TIMESTAMP '2024-12-30') / 3600000000.0), 0) AS BIGINT)
           AS age_hours
FROM o
"""

FEED_CTE = r"""
WITH rows AS (
    SELECT DISTINCT ON (feed_row) * FROM order_feed ORDER BY feed_row
), t AS (
    SELECT feed_row,
           "timestamp" AS raw_timestamp, qty AS raw_qty,
           line_value_excluding_tax AS raw_excl, line_value_including_tax AS raw_incl,
           nullif(trim(id, ' ' || chr(9)), '') AS id,
           nullif(trim(order_id, ' ' || chr(9)), '') AS order_id,
           nullif(trim(customer_id, ' ' || chr(9)), '') AS customer_id,
           nullif(trim(product_ex_id, ' ' || chr(9)), '') AS product_ex_id,
           nullif(trim(qty, ' ' || chr(9)), '') AS qty_t,
           nullif(trim("timestamp", ' ' || chr(9)), '') AS ts_t,
           upper(nullif(trim(status, ' ' || chr(9)), '')) AS status,
           nullif(trim(line_value_excluding_tax, ' ' || chr(9)), '') AS excl_t,
           nullif(trim(line_value_including_tax, ' ' || chr(9)), '') AS incl_t,
           upper(nullif(trim(currency, ' ' || chr(9)), '')) AS currency,
           lower(nullif(trim(customer_email_address, ' ' || chr(9)), '')) AS customer_email_address,
           upper(nullif(trim(billing_address_country, ' ' || chr(9)), '')) AS billing_address_country
    FROM rows
), p AS (
    SELECT *,
           CASE WHEN regexp_full_match(qty_t, '-?[0-9]+') THEN TRY_CAST(qty_t AS BIGINT) END AS qty_v,
           CASE WHEN regexp_full_match(ts_t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(ts_t, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(ts_t, '[0-9]+') AND TRY_CAST(ts_t AS BIGINT) <= 9223372036854775
                     THEN epoch_ms(TRY_CAST(ts_t AS BIGINT)) END AS ts_v,
           CASE WHEN regexp_full_match(excl_t, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(excl_t AS DECIMAL(18,2)) END
               AS excl_v,
           CASE WHEN regexp_full_match(incl_t, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(incl_t AS DECIMAL(18,2)) END
               AS incl_v
    FROM t
), checked AS (
    SELECT *,
           id IS NULL AS bad_id,
           ts_v IS NULL AS bad_ts,
           qty_t IS NOT NULL AND (qty_v IS NULL OR qty_v < 1) AS bad_qty,
           excl_t IS NOT NULL AND (excl_v IS NULL OR excl_v < 0) AS bad_excl,
           incl_t IS NOT NULL AND (incl_v IS NULL OR incl_v < 0) AS bad_incl
    FROM p
)
"""

CONFORM_ORDER_FEED_SQL = FEED_CTE + """
SELECT feed_row, id, order_id, customer_id, product_ex_id, qty_v AS qty, ts_v AS "timestamp", status,
       excl_v AS line_value_excluding_tax, incl_v AS line_value_including_tax,
       currency, customer_email_address, billing_address_country
FROM checked WHERE NOT (bad_id OR bad_ts OR bad_qty OR bad_excl OR bad_incl)
"""

ORDER_FEED_REJECTS_SQL = FEED_CTE + """
SELECT feed_row,
       list_filter([CASE WHEN bad_id THEN 'id' END, CASE WHEN bad_ts THEN 'timestamp' END,
                    CASE WHEN bad_qty THEN 'qty' END, CASE WHEN bad_excl THEN 'line_value_excluding_tax' END,
                    CASE WHEN bad_incl THEN 'line_value_including_tax' END], lambda x: x IS NOT NULL) AS reasons,
       raw_timestamp, raw_qty, raw_excl, raw_incl
FROM checked WHERE bad_id OR bad_ts OR bad_qty OR bad_excl OR bad_incl
"""

ORDER_FEED_PROFILE_SQL = FEED_CTE + """
, counts AS (
    SELECT count(*) AS n,
           count(id) AS p_id, count(order_id) AS p_order_id, count(customer_id) AS p_customer_id,
           count(product_ex_id) AS p_product_ex_id, count(qty_t) AS p_qty, count(ts_t) AS p_ts,
           count(status) AS p_status, count(excl_t) AS p_excl, count(incl_t) AS p_incl, count(currency) AS p_currency,
           count(customer_email_address) AS p_email, count(billing_address_country) AS p_country,
           count(*) FILTER (WHERE qty_v >= 1) AS k_qty, count(ts_v) AS k_ts,
           count(*) FILTER (WHERE excl_v >= 0) AS k_excl, count(*) FILTER (WHERE incl_v >= 0) AS k_incl
    FROM checked
), fields AS (
    SELECT 'id' AS field, n, p_id AS present, p_id AS parsed FROM counts
    UNION ALL SELECT 'order_id', n, p_order_id, p_order_id FROM counts
    UNION ALL SELECT 'customer_id', n, p_customer_id, p_customer_id FROM counts
    UNION ALL SELECT 'product_ex_id', n, p_product_ex_id, p_product_ex_id FROM counts
    UNION ALL SELECT 'qty', n, p_qty, k_qty FROM counts
    UNION ALL SELECT 'timestamp', n, p_ts, k_ts FROM counts
    UNION ALL SELECT 'status', n, p_status, p_status FROM counts
    UNION ALL SELECT 'line_value_excluding_tax', n, p_excl, k_excl FROM counts
    UNION ALL SELECT 'line_value_including_tax', n, p_incl, k_incl FROM counts
    UNION ALL SELECT 'currency', n, p_currency, p_currency FROM counts
    UNION ALL SELECT 'customer_email_address', n, p_email, p_email FROM counts
    UNION ALL SELECT 'billing_address_country', n, p_country, p_country FROM counts
)
SELECT field, n AS rows, present, parsed, present - parsed AS failed FROM fields
"""


WEEK_PROGRESS_SQL = SEASONAL_CTE + """
, booked AS (
    SELECT CAST("timestamp" AS DATE) AS day_date, CAST(sum(total_value) AS DOUBLE) AS booked
    FROM sales WHERE "timestamp" >= TIMESTAMP '2024-12-30' GROUP BY 1
), prog AS (
    SELECT w.weekday, w.day_date, w.day_forecast,
           CASE WHEN CAST(w.day_date AS TIMESTAMP) < TIMESTAMP '2024-12-30' THEN coalesce(b.booked, 0.0) END AS actual
    FROM weekday w LEFT JOIN booked b USING (day_date)
)
SELECT weekday, day_date, day_forecast, actual, actual - day_forecast AS delta,
       coalesce(sum(actual) OVER (), 0.0) AS week_actual,
       sum(coalesce(actual, day_forecast)) OVER () AS week_blended
FROM prog
"""

YEAR_CHART_SQL = SEASONAL_CTE + """
, actual AS (
    SELECT week_date, CAST(revenue AS DOUBLE) AS actual, CAST(NULL AS DOUBLE) AS forecast,
           CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper
    FROM dense ORDER BY week_date DESC LIMIT 26
), chart AS (
    SELECT * FROM actual
    UNION ALL
    SELECT week_date, NULL, forecast, lower, upper FROM bands WHERE h <= 52 - (SELECT count(*) FROM actual)
)
SELECT CAST(row_number() OVER (ORDER BY week_date) AS INTEGER) AS point, week_date, actual, forecast, lower, upper
FROM chart
"""

SALES_KPI_SECTION_SQL = DENSE_WEEKS_CTE + f"""
, trail AS (
    SELECT CAST(coalesce(sum(total_value) FILTER (WHERE "timestamp" >= {T} - INTERVAL 1 YEAR), 0) AS DECIMAL(38,2))
               AS total_sales,
           CAST(coalesce(sum(total_value) FILTER (WHERE "timestamp" >= {T} - INTERVAL 24 HOUR), 0) AS DECIMAL(38,2))
               AS yesterday_sales,
           count(DISTINCT order_id) FILTER (WHERE "timestamp" >= {T} - INTERVAL 24 HOUR) AS o1,
           count(DISTINCT order_id) FILTER (WHERE "timestamp" >= {T} - INTERVAL 7 DAY) AS o7,
           coalesce(sum(total_value) FILTER (WHERE "timestamp" >= {T} - INTERVAL 7 DAY), 0) AS r7
    FROM sales
), daily AS (
    SELECT CAST(coalesce({_div2('sum(revenue)', 'count(*)')}, 0) AS DECIMAL(38,2)) AS last_7_days_average_sales
    FROM (SELECT CAST("timestamp" AS DATE) AS day, sum(total_value) AS revenue
          FROM sales WHERE "timestamp" >= {T} - INTERVAL 7 DAY GROUP BY 1)
), last_week AS (
    SELECT orders, customers, revenue, CAST(coalesce({_div2('revenue', 'orders')}, 0) AS DECIMAL(38,2)) AS aov
    FROM dense WHERE week_date = DATE '2024-12-23'
), new_customers AS (
    SELECT count(*) AS n FROM (SELECT customer_id, min("timestamp") AS f FROM sales GROUP BY 1)
    WHERE f >= TIMESTAMP '2024-12-23' AND f < TIMESTAMP '2024-12-30'
), yearly AS (
    SELECT CAST(coalesce({_div2('sum(revenue)', 'sum(orders)')}, 0) AS DECIMAL(38,2)) AS aov FROM dense
)
SELECT t.total_sales, t.yesterday_sales,
       CAST(coalesce({_div2('t.yesterday_sales', 't.o1')}, 0) AS DECIMAL(38,2)) AS yesterday_aov,
       CAST(coalesce({_div2('t.r7', 't.o7')}, 0) AS DECIMAL(38,2)) AS last_7_days_aov,
       d.last_7_days_average_sales,
       w.orders AS last_week_orders, w.customers AS last_week_customers, w.aov AS last_week_aov,
       w.revenue AS last_week_sales, n.n AS last_week_new_customers, y.aov AS last_year_aov
FROM trail t, daily d, last_week w, new_customers n, yearly y
"""

SEGMENT_HISTORY_SQL = VALUE_SEGMENTS_CTE + f"""
, points AS (
    SELECT k, {T} - INTERVAL (7 * k) DAY AS point FROM (SELECT unnest(generate_series(1, 9)) AS k)
), before AS (
    SELECT p.k, p.point, s.customer_id, sum(s.total_value) AS spend
    FROM points p JOIN sales s ON s."timestamp" < p.point
    GROUP BY p.k, p.point, s.customer_id
), past AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY k) = 1 THEN 0.0
                   ELSE (rank() OVER (PARTITION BY k ORDER BY spend) - 1) / (count(*) OVER (PARTITION BY k) - 1.0)
              END AS pr
    FROM before
), counted AS (
    SELECT k, CASE WHEN pr > 0.75 THEN 'HIGH_VALUE' WHEN pr < 0.25 THEN 'LOW_VALUE' ELSE 'AVERAGE_VALUE' END AS segment,
           count(*) AS members
    FROM past JOIN status USING (customer_id) WHERE status.active GROUP BY 1, 2
), now AS (
    SELECT 0 AS k, segment, count(*) AS members FROM members GROUP BY segment
), grid AS (
    SELECT s.segment, p.k, p.point
    FROM (SELECT unnest(['HIGH_VALUE', 'AVERAGE_VALUE', 'LOW_VALUE']) AS segment) s
    CROSS JOIN (SELECT 0 AS k, {T} AS point UNION ALL SELECT k, point FROM points) p
)
SELECT g.segment, g.point, CAST(coalesce(c.members, n.members, 0) AS BIGINT) AS members
FROM grid g
LEFT JOIN counted c ON c.k = g.k AND c.segment = g.segment AND g.k > 0
LEFT JOIN now n ON n.segment = g.segment AND g.k = 0
"""


CATEGORY_MOVERS_SQL = SALES_CTE + """
, ranked AS (
    SELECT w, a.product_ex_id, p.name, p.category, a.quantity, a.revenue,
           row_number() OVER (PARTITION BY w, p.category
                              ORDER BY a.quantity DESC NULLS LAST, a.revenue DESC, a.product_ex_id ASC NULLS LAST)
               AS position
    FROM (SELECT CASE WHEN "timestamp" >= TIMESTAMP '2024-12-23' THEN 0 ELSE 1 END AS w, product_ex_id,
                 CAST(sum(qty) AS BIGINT) AS quantity, CAST(sum(total_value) AS DECIMAL(38,2)) AS revenue
          FROM sales WHERE "timestamp" >= TIMESTAMP '2024-12-16' AND "timestamp" < TIMESTAMP '2024-12-30'
          GROUP BY 1, 2) a
    LEFT JOIN products p ON a.product_ex_id = p.product_id
)
SELECT t.category, CAST(t.position AS INTEGER) AS position, t.product_ex_id, coalesce(t.name, 'Unknown') AS name,
       t.quantity, t.revenue, CAST(coalesce(b.position, 0) AS INTEGER) AS previous_position,
       CAST(b.position - t.position AS INTEGER) AS change,
       CASE WHEN b.position IS NULL THEN 'New'
            WHEN b.position - t.position > 0 THEN '+' || CAST(b.position - t.position AS VARCHAR)
            ELSE CAST(b.position - t.position AS VARCHAR) END AS change_label
FROM ranked t
LEFT JOIN ranked b ON b.w = 1 AND t.category IS NOT DISTINCT FROM b.category
                   AND t.product_ex_id IS NOT DISTINCT FROM b.product_ex_id
WHERE t.w = 0 AND t.position <= 5
"""

CUSTOMER_COHORTS_SQL = SALES_CTE + """
, per_month AS (
    SELECT customer_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month, sum(total_value) AS revenue
    FROM sales GROUP BY 1, 2
), firsts AS (SELECT customer_id, min(month) AS cohort FROM per_month GROUP BY 1)
, sizes AS (SELECT cohort, count(*) AS cohort_customers FROM firsts GROUP BY 1)
SELECT f.cohort AS cohort_month,
       CAST(date_diff('month', f.cohort, p.month) AS INTEGER) AS months_since,
       s.cohort_customers, count(*) AS active_customers, CAST(sum(p.revenue) AS DECIMAL(38,2)) AS revenue
FROM per_month p JOIN firsts f USING (customer_id) JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, date_diff('month', f.cohort, p.month), s.cohort_customers
"""



def _series_forecast_sql(series_sales: str, key: str) -> str:
    """The trend-and-season forecast with bands, run per value of ``key``."""
    return SALES_CTE + f"""
, ss AS ({series_sales})
, weekly AS (SELECT {key}, week_date, CAST(sum(total_value) AS DECIMAL(38,2)) AS revenue FROM ss GROUP BY 1, 2)
, firsts AS (
    SELECT {key}, CASE WHEN min(week_date) > DATE '2024-12-23' THEN DATE '2024-12-23' - INTERVAL 51 WEEK
                       ELSE greatest(min(week_date), DATE '2024-12-23' - INTERVAL 51 WEEK) END AS first_week
    FROM ss GROUP BY 1
), spine AS (
    SELECT {key}, CAST(unnest(generate_series(CAST(first_week AS TIMESTAMP), TIMESTAMP '2024-12-23', INTERVAL 7 DAY))
                       AS DATE) AS week_date
    FROM firsts
), dense AS (
    SELECT s.{key}, s.week_date, CAST(coalesce(w.revenue, 0) AS DOUBLE) AS y
    FROM spine s LEFT JOIN weekly w ON s.{key} IS NOT DISTINCT FROM w.{key} AND s.week_date = w.week_date
), series AS (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY week_date) AS x FROM dense
), rolled AS (
    SELECT *, avg(y) OVER (PARTITION BY {key} ORDER BY x ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING) AS rolling
    FROM series
), smoothed AS (
    SELECT *, avg(rolling) OVER (PARTITION BY {key} ORDER BY x ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING) AS centred
    FROM rolled
), sums AS (
    SELECT {key}, count(*) AS n, sum(x) AS sx, sum(centred) AS sc, sum(x * centred) AS sxc, sum(x * x) AS sxx
    FROM smoothed GROUP BY 1
), line AS (
    SELECT {key}, n,
           CASE WHEN n >= 2 AND n * sxx - sx * sx <> 0 THEN (n * sxc - sx * sc) / (n * sxx - sx * sx) ELSE 0.0 END AS m,
           CASE WHEN n >= 2 AND n * sxx - sx * sx <> 0
                THEN (sc - (n * sxc - sx * sc) / (n * sxx - sx * sx) * sx) / n ELSE 0.0 END AS b
    FROM sums
), d AS (
    SELECT s.{key}, s.week_date, s.y - (l.m * s.x + l.b) AS residual
    FROM series s JOIN line l ON s.{key} IS NOT DISTINCT FROM l.{key}
), fitted AS (
    SELECT *, weekofyear(week_date) AS iso_week,
           avg(residual) OVER (PARTITION BY {key}, weekofyear(week_date)) AS season,
           coalesce(stddev_samp(residual) OVER (PARTITION BY {key}), 0.0) AS sigma
    FROM d
), seasons AS (SELECT DISTINCT {key}, iso_week, season FROM fitted)
, sig AS (SELECT DISTINCT {key}, sigma FROM fitted)
, steps AS (
    SELECT h, CAST(DATE '2024-12-30' + INTERVAL (7 * (h - 1)) DAY AS DATE) AS week_date
    FROM (SELECT unnest(generate_series(1, 52)) AS h)
), fc AS (
    SELECT l.{key}, st.h, st.week_date,
           round(greatest(l.m * (l.n + st.h) + l.b + coalesce(se.season, 0.0), 0.0), 2) AS forecast, l.n
    FROM line l CROSS JOIN steps st
    LEFT JOIN seasons se ON se.{key} IS NOT DISTINCT FROM l.{key} AND se.iso_week = weekofyear(st.week_date)
)
SELECT fc.{key}, CAST(fc.h AS INTEGER) AS h, fc.week_date, fc.forecast,
       round(greatest(fc.forecast - 1.28 * sig.sigma * sqrt(fc.h * (1 + fc.h / fc.n)), 0.0), 2) AS lower,
       round(fc.forecast + 1.28 * sig.sigma * sqrt(fc.h * (1 + fc.h / fc.n)), 2) AS upper
FROM fc JOIN sig ON fc.{key} IS NOT DISTINCT FROM sig.{key}
"""


CATEGORY_WEEKLY_FORECAST_SQL = _series_forecast_sql(
    "SELECT s.*, p.category FROM sales s LEFT JOIN products p ON s.product_ex_id = p.product_id", "category"
)

PRODUCT_WEEKLY_FORECAST_SQL = _series_forecast_sql(
    "SELECT * FROM sales WHERE product_ex_id IS NOT NULL", "product_ex_id"
)


SEGMENT_REPORT_SQL = SEGMENT_CTE + f"""
, prof AS (
    SELECT spine.segment, count(m.customer_id) AS members,
           count(m.customer_id) FILTER (WHERE m.orders = 1) AS one_order_members,
           CAST(coalesce(sum(m.orders), 0) AS BIGINT) AS orders,
           CAST(coalesce({_div2('sum(m.lifetime)', 'count(m.customer_id)')}, 0) AS DECIMAL(38,2)) AS average_spend,
           CAST(coalesce(round(avg(CAST(m.lifetime AS DECIMAL(38,10)) / m.orders), 2), 0) AS DECIMAL(38,2))
               AS average_order_value,
           CAST(coalesce(sum(m.spend_1y), 0) AS DECIMAL(38,2)) AS year_spend
    FROM spine LEFT JOIN members m USING (segment) GROUP BY spine.segment
), shares AS (
    SELECT p.segment,
           CAST(CASE WHEN p.members = 0 OR h.active_customers = 0 THEN 0
                     ELSE {_div2('p.members * 100', 'h.active_customers')} END AS DECIMAL(10,2))
               AS active_percent,
           CAST(CASE WHEN p.members = 0 THEN 0
                     ELSE {_div2('p.one_order_members * 100', 'p.members')} END AS DECIMAL(10,2))
               AS one_order_percent,
           CAST(CASE WHEN p.year_spend = 0 OR h.all_spend_1y = 0 THEN 0
                     ELSE {_ratio2('p.year_spend', 'h.all_spend_1y')} * 100 END AS DECIMAL(10,2))
               AS year_spend_percent
    FROM profile p CROSS JOIN health h
), cad AS (
    SELECT spine.segment,
           CAST(floor(coalesce(avg(date_diff('microsecond', t.tenure_start, {T}) / 1000000.0 / m.orders), 0.0))
                AS BIGINT) AS secs
    FROM spine LEFT JOIN members m USING (segment) LEFT JOIN tenure_start t ON m.customer_id = t.customer_id
    GROUP BY spine.segment
), labels AS (
    SELECT segment,
           CASE WHEN secs <= 0 THEN ''
                WHEN secs < 60 THEN printf('%d seconds', secs)
                WHEN secs < 3600 THEN printf('%d minutes and %d seconds', secs // 60, secs % 60)
                WHEN secs < 86400 THEN printf('%d hours and %d minutes', secs // 3600, (secs % 3600) // 60)
                ELSE printf('%d days and %d hours', secs // 86400, (secs % 86400) // 3600) END AS cadence_label
    FROM cad
), top AS (
    SELECT segment, list(name ORDER BY position) AS top_products
    FROM (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY buyers DESC, revenue DESC, product_id) AS position
          FROM reach)
    WHERE position <= 5 GROUP BY segment
), lead AS (
    SELECT segment, name AS leading_product
    FROM (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY buyers DESC, revenue DESC, product_id) AS position
          FROM first_reach)
    WHERE position = 1
)
SELECT p.segment, p.members, p.one_order_members, p.orders, p.average_spend, p.average_order_value, p.year_spend,
       s.active_percent, s.one_order_percent, CAST(100 - s.one_order_percent AS DECIMAL(10,2)) AS multi_order_percent,
       s.year_spend_percent, l.cadence_label, ld.leading_product, coalesce(t.top_products, []) AS top_products
FROM prof p JOIN shares s USING (segment) JOIN labels l USING (segment)
LEFT JOIN lead ld USING (segment) LEFT JOIN top t USING (segment)
"""

WEEKLY_KPI_BACKFILL_SQL = SALES_CTE + f"""
, mondays AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-09', TIMESTAMP '2024-12-30', INTERVAL 7 DAY)) AS TIMESTAMP)
           AS m
), weekly AS (
    SELECT week_date, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
           sum(total_value) AS revenue
    FROM sales GROUP BY week_date
), firsts AS (SELECT customer_id, min("timestamp") AS f FROM sales GROUP BY 1)
, windowed AS (
    SELECT mo.m,
           coalesce(sum(s.total_value) FILTER (WHERE s."timestamp" >= mo.m - INTERVAL 1 YEAR), 0) AS total_sales,
           coalesce(sum(s.total_value) FILTER (WHERE s."timestamp" >= mo.m - INTERVAL 24 HOUR), 0) AS y_rev,
           count(DISTINCT s.order_id) FILTER (WHERE s."timestamp" >= mo.m - INTERVAL 24 HOUR) AS y_orders
    FROM mondays mo LEFT JOIN sales s ON s."timestamp" < mo.m AND s."timestamp" >= mo.m - INTERVAL 1 YEAR
    GROUP BY mo.m
), days AS (
    SELECT mo.m, sum(d.revenue) AS rev7, count(*) AS days7
    FROM mondays mo
    JOIN (SELECT CAST("timestamp" AS DATE) AS day, sum(total_value) AS revenue FROM sales GROUP BY 1) d
      ON d.day >= CAST(mo.m AS DATE) - 7 AND d.day < CAST(mo.m AS DATE)
    GROUP BY mo.m
), last_week AS (
    SELECT mo.m, w.orders, w.customers, w.revenue
    FROM mondays mo LEFT JOIN weekly w ON w.week_date = CAST(mo.m AS DATE) - 7
), yearly AS (
    SELECT mo.m, sum(w.revenue) AS rev, sum(w.orders) AS orders
    FROM mondays mo LEFT JOIN weekly w
      ON w.week_date >= CAST(mo.m AS DATE) - 364 AND w.week_date <= CAST(mo.m AS DATE) - 7
    GROUP BY mo.m
), news AS (
    SELECT mo.m, count(f.customer_id) AS n
    FROM mondays mo LEFT JOIN firsts f ON f.f >= mo.m - INTERVAL 7 DAY AND f.f < mo.m
    GROUP BY mo.m
)
SELECT w.m AS as_of,
       CAST(w.total_sales AS DECIMAL(38,2)) AS total_sales,
       CAST(w.y_rev AS DECIMAL(38,2)) AS yesterday_sales,
       CAST(coalesce({_div2('w.y_rev', 'w.y_orders')}, 0) AS DECIMAL(38,2)) AS yesterday_aov,
       CAST(coalesce({_div2('lw.revenue', 'lw.orders')}, 0) AS DECIMAL(38,2)) AS last_7_days_aov,
       CAST(coalesce({_div2('d.rev7', 'd.days7')}, 0) AS DECIMAL(38,2)) AS last_7_days_average_sales,
       CAST(coalesce(lw.orders, 0) AS BIGINT) AS last_week_orders,
       CAST(coalesce(lw.customers, 0) AS BIGINT) AS last_week_customers,
       CAST(coalesce({_div2('lw.revenue', 'lw.orders')}, 0) AS DECIMAL(38,2)) AS last_week_aov,
       CAST(coalesce(lw.revenue, 0) AS DECIMAL(38,2)) AS last_week_sales,
       CAST(n.n AS BIGINT) AS last_week_new_customers,
       CAST(coalesce({_div2('y.rev', 'y.orders')}, 0) AS DECIMAL(38,2)) AS last_year_aov
FROM windowed w JOIN last_week lw USING (m) JOIN yearly y USING (m) JOIN news n USING (m) LEFT JOIN days d USING (m)
"""

ORDER_LINE_HISTORY_SQL = """
SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', created) AS created,
                  timezone('UTC', updated) AS updated),
       lead(timezone('UTC', updated)) OVER (PARTITION BY id ORDER BY updated) AS known_until
FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY id, updated) = 1)
"""

BOUGHT_TOGETHER_SQL = SALES_CTE + """,
baskets AS (SELECT DISTINCT order_id, product_ex_id AS product FROM sales WHERE product_ex_id IS NOT NULL),
sold AS (SELECT product, count(*) AS orders FROM baskets GROUP BY product),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_both
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product < b.product
    GROUP BY ALL
)
SELECT product_a, product_b, pa.name, pb.name, orders_both, sa.orders, sb.orders,
       100.0 * orders_both / sa.orders, 100.0 * orders_both / sb.orders,
       CAST(orders_both AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(sa.orders AS DOUBLE) * sb.orders)
FROM pairs
JOIN sold sa ON sa.product = product_a
JOIN sold sb ON sb.product = product_b
LEFT JOIN products pa ON pa.product_id = product_a
LEFT JOIN products pb ON pb.product_id = product_b
"""

# Every week asks anew which version of each line was known when it closed.
WEEK_RESTATEMENT_SQL = f"""
WITH versions AS (
    SELECT DISTINCT id, timezone('UTC', updated) AS updated, customer_id, status, timezone('UTC', "timestamp") AS ts,
           CAST(coalesce(line_value_including_tax, line_value_excluding_tax, 0) * coalesce(qty, 1) AS DECIMAL(38,2)) AS v
    FROM order_lines
),
closes AS (
    SELECT DISTINCT CAST(date_trunc('week', ts) AS DATE) AS w FROM versions
    WHERE ts < {T} AND date_trunc('week', ts) + INTERVAL 7 DAY <= {T}
),
known AS (
    SELECT w, arg_max(versions, updated) AS k FROM closes JOIN versions ON updated < w + INTERVAL 7 DAY GROUP BY w, id
),
newest AS (
    SELECT arg_max(versions, updated) AS k, min(updated) AS since FROM versions GROUP BY id
),
counted AS (
    SELECT w, k, true AS at_close, false AS late FROM known WHERE date_trunc('week', k.ts) = w
    UNION ALL
    SELECT w, k, false, since >= w + INTERVAL 7 DAY FROM newest JOIN closes ON date_trunc('week', k.ts) = w
),
sums AS (
    SELECT w, coalesce(sum(k.v) FILTER (at_close), 0) AS first_revenue, coalesce(sum(k.v) FILTER (late), 0) AS late_revenue,
           coalesce(sum(k.v) FILTER (NOT at_close), 0) AS current_revenue
    FROM counted
    WHERE k.customer_id IN (SELECT user_id FROM users) AND k.ts < {T}
      AND upper(k.status) IN ('PAID', 'PARTIALLY_PAID', 'PARTIALLY_REFUNDED')
    GROUP BY w
)
SELECT w, first_revenue, late_revenue, current_revenue - first_revenue - late_revenue, current_revenue FROM sums
"""

REPEAT_INTERVAL_SQL = SALES_CTE + """,
orders AS (
    SELECT product_ex_id, customer_id, order_id, min("timestamp") AS placed FROM sales
    WHERE product_ex_id IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT product_ex_id, customer_id,
           (epoch_us(placed) - lag(epoch_us(placed)) OVER (PARTITION BY product_ex_id, customer_id ORDER BY placed)) / 86400e6 AS days
    FROM orders
    QUALIFY days IS NOT NULL
),
own AS (SELECT product_ex_id, customer_id, median(days) AS days, count(*) AS n FROM gaps GROUP BY ALL),
typical AS (SELECT product_ex_id, median(days) AS days, count(*) AS customers FROM own GROUP BY ALL),
overall AS (SELECT product_ex_id, median(days) AS days, count(*) AS n FROM gaps GROUP BY ALL)
SELECT product_ex_id, name, coalesce(customers, 0), coalesce(n, 0), overall.days, typical.days
FROM (SELECT DISTINCT product_ex_id FROM orders)
LEFT JOIN overall USING (product_ex_id)
LEFT JOIN typical USING (product_ex_id)
LEFT JOIN products ON product_id = product_ex_id
"""

SALES_RECONCILIATION_SQL = SALES_CTE + f"""
, reasons AS (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'NO_CUSTOMER'
        WHEN customer_id NOT IN (SELECT user_id FROM users)
            THEN CASE WHEN lower(trim(customer_id)) IN (SELECT lower(trim(user_id)) FROM users)
                      THEN 'CUSTOMER_FORMAT' ELSE 'UNKNOWN_CUSTOMER' END
        WHEN "timestamp" IS NULL THEN 'NO_TIME'
        WHEN timezone('UTC', "timestamp") >= {T} THEN 'LATER'
        WHEN coalesce(trim(status), '') = '' THEN 'NO_STATUS'
        WHEN id IN (SELECT id FROM sales) THEN 'COUNTED'
        WHEN upper(trim(status)) IN ('PAID', 'PARTIALLY_PAID', 'PARTIALLY_REFUNDED') THEN 'STATUS_FORMAT'
        ELSE 'NOT_PAID' END AS reason
    FROM current_lines
)
SELECT reason, count(id) AS lines, count(DISTINCT order_id) AS orders,
       coalesce(sum(CAST(coalesce(line_value_including_tax, line_value_excluding_tax, 0) * coalesce(qty, 1)
                         AS DECIMAL(38,2))), 0) AS value
FROM unnest(['NO_CUSTOMER', 'CUSTOMER_FORMAT', 'UNKNOWN_CUSTOMER', 'NO_TIME', 'LATER', 'NO_STATUS', 'STATUS_FORMAT',
             'NOT_PAID', 'COUNTED']) AS r(reason)
LEFT JOIN reasons USING (reason)
GROUP BY reason
"""

PRODUCT_RETURNS_SQL = SALES_CTE + f"""
, ended AS (
    SELECT product_ex_id, upper(status) = 'RETURNED' AS back,
           CAST(coalesce(line_value_including_tax, line_value_excluding_tax, 0) * coalesce(qty, 1) AS DECIMAL(38,2)) AS v
    FROM known_lines
    WHERE timezone('UTC', "timestamp") < {T}
      AND upper(status) IN ('RETURNED', 'PAID', 'PARTIALLY_PAID', 'PARTIALLY_REFUNDED')
)
SELECT e.product_ex_id, any_value(p.name) AS name, count(*) FILTER (NOT back) AS kept_lines,
       count(*) FILTER (back) AS returned_lines, coalesce(sum(v) FILTER (NOT back), 0) AS kept_value,
       coalesce(sum(v) FILTER (back), 0) AS returned_value, 100.0 * avg(CAST(back AS INT)) AS return_percent
FROM ended e LEFT JOIN products p ON p.product_id = e.product_ex_id
GROUP BY e.product_ex_id
"""

CHANNEL_SALES_SQL = FEED_CTE + f"""
, fed AS (
    SELECT * FROM checked
    WHERE NOT (bad_id OR bad_ts OR bad_qty OR bad_excl OR bad_incl) AND id NOT IN (SELECT id FROM order_lines)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_row DESC) = 1
), shop AS (
    SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1
), both_channels AS (
    SELECT 'SHOP' AS channel, order_id, customer_id, qty, timezone('UTC', "timestamp") AS ordered, status,
           coalesce(line_value_including_tax, line_value_excluding_tax, 0) AS price FROM shop
    UNION ALL
    SELECT 'FEED', order_id, customer_id, qty_v, ts_v, status, coalesce(incl_v, excl_v, 0) FROM fed
), sold AS (
    SELECT *, CAST(date_trunc('week', ordered) AS DATE) AS week_date, CAST(price * coalesce(qty, 1) AS DECIMAL(38,2)) AS v
    FROM both_channels
    WHERE customer_id IN (SELECT user_id FROM users) AND ordered < {T}
      AND upper(status) IN ('PAID', 'PARTIALLY_PAID', 'PARTIALLY_REFUNDED')
)
SELECT coalesce(channel, 'ALL') AS channel, week_date, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, sum(v) AS revenue
FROM sold GROUP BY GROUPING SETS ((channel, week_date), (week_date))
"""

CONFORM_BY_RULES_SQL = """
WITH t AS (
    SELECT DISTINCT ON (feed_row) feed_row, nullif(trim(order_id, ' ' || chr(9)), '') AS o,
           nullif(trim(product_ex_id, ' ' || chr(9)), '') AS p, nullif(trim(qty, ' ' || chr(9)), '') AS q
    FROM order_feed
), f AS (
    SELECT feed_row, CASE WHEN o IS NOT NULL OR p IS NOT NULL THEN concat_ws('_', o, p) END AS line_ref,
           left(upper(o), 8) AS order_code,
           CASE WHEN regexp_full_match(q, '-?[0-9]+') AND TRY_CAST(q AS BIGINT) BETWEEN 1 AND 3 THEN TRY_CAST(q AS BIGINT) END AS qty
    FROM t
)
SELECT *, list_filter([CASE WHEN line_ref IS NULL THEN 'line_ref' END, CASE WHEN qty IS NULL THEN 'qty' END],
                      lambda x: x IS NOT NULL) AS failures
FROM f
"""


REFERENCE_SQL: dict[str, str] = {
    "land_order_lines": LAND_ORDER_LINES_SQL,
    "land_users": LAND_USERS_SQL,
    "known_customer_lines": KNOWN_CUSTOMER_LINES_SQL,
    "paid_lines": PAID_LINES_SQL,
    "line_revenue": LINE_REVENUE_SQL,
    "trailing_sales": TRAILING_SALES_SQL,
    "trailing_order_value": TRAILING_ORDER_VALUE_SQL,
    "average_daily_sales": AVERAGE_DAILY_SALES_SQL,
    "weekly_sales": WEEKLY_SALES_SQL,
    "dense_weeks": DENSE_WEEKS_SQL,
    "last_week_summary": LAST_WEEK_SUMMARY_SQL,
    "new_vs_returning": NEW_VS_RETURNING_SQL,
    "yearly_order_value": YEARLY_ORDER_VALUE_SQL,
    "recent_week_ranking": RECENT_WEEK_RANKING_SQL,
    "customer_spend": CUSTOMER_SPEND_SQL,
    "customer_status": CUSTOMER_STATUS_SQL,
    "first_order": FIRST_ORDER_SQL,
    "customer_tenure": CUSTOMER_TENURE_SQL,
    "customer_loyalty": CUSTOMER_LOYALTY_SQL,
    "value_segments": VALUE_SEGMENTS_SQL,
    "segment_profile": SEGMENT_PROFILE_SQL,
    "product_ranking": PRODUCT_RANKING_SQL,
    "first_purchase_value": FIRST_PURCHASE_VALUE_SQL,
    "word_cloud": WORD_CLOUD_SQL,
    "top_movers": TOP_MOVERS_SQL,
    "movers_table": MOVERS_TABLE_SQL,
    "repeat_purchases": REPEAT_PURCHASES_SQL,
    "subscription_opportunities": SUBSCRIPTION_OPPORTUNITIES_SQL,
    "customer_health": CUSTOMER_HEALTH_SQL,
    "weekly_sales_by_category": WEEKLY_SALES_BY_CATEGORY_SQL,
    "product_terms": PRODUCT_TERMS_SQL,
    "daily_sales_calendar": DAILY_SALES_CALENDAR_SQL,
    "hourly_sales_calendar": HOURLY_SALES_CALENDAR_SQL,
    "centred_moving_average": CENTRED_MOVING_AVERAGE_SQL,
    "linear_trend": LINEAR_TREND_SQL,
    "detrend": DETREND_SQL,
    "seasonal_fit": SEASONAL_FIT_SQL,
    "weekly_forecast": WEEKLY_FORECAST_SQL,
    "prediction_intervals": PREDICTION_INTERVALS_SQL,
    "weekday_forecast": WEEKDAY_FORECAST_SQL,
    "forecast_rank": FORECAST_RANK_SQL,
    "year_over_year": YEAR_OVER_YEAR_SQL,
    "quarter_outlook": QUARTER_OUTLOOK_SQL,
    "segment_shares": SEGMENT_SHARES_SQL,
    "purchase_cadence": PURCHASE_CADENCE_SQL,
    "segment_product_reach": SEGMENT_PRODUCT_REACH_SQL,
    "segment_top_products": SEGMENT_TOP_PRODUCTS_SQL,
    "segment_leading_purchase": SEGMENT_LEADING_PURCHASE_SQL,
    "climber_and_faller": CLIMBER_AND_FALLER_SQL,
    "lemmatize_terms": LEMMATIZE_TERMS_SQL,
    "localize_orders": LOCALIZE_ORDERS_SQL,
    "conform_order_feed": CONFORM_ORDER_FEED_SQL,
    "order_feed_rejects": ORDER_FEED_REJECTS_SQL,
    "order_feed_profile": ORDER_FEED_PROFILE_SQL,
    "land_order_lines_stream": LAND_ORDER_LINES_SQL,
    "weekly_sales_stream": WEEKLY_SALES_SQL,
    "customer_spend_stream": CUSTOMER_SPEND_SQL,
    "week_progress": WEEK_PROGRESS_SQL,
    "year_chart": YEAR_CHART_SQL,
    "sales_kpi_section": SALES_KPI_SECTION_SQL,
    "segment_history": SEGMENT_HISTORY_SQL,
    "category_movers": CATEGORY_MOVERS_SQL,
    "customer_cohorts": CUSTOMER_COHORTS_SQL,
    "category_weekly_forecast": CATEGORY_WEEKLY_FORECAST_SQL,
    "product_weekly_forecast": PRODUCT_WEEKLY_FORECAST_SQL,
    "segment_report": SEGMENT_REPORT_SQL,
    "weekly_kpi_backfill": WEEKLY_KPI_BACKFILL_SQL,
    "bought_together": BOUGHT_TOGETHER_SQL,
    "week_restatement": WEEK_RESTATEMENT_SQL,
    "repeat_interval": REPEAT_INTERVAL_SQL,
    "order_line_history": ORDER_LINE_HISTORY_SQL,
    "sales_reconciliation": SALES_RECONCILIATION_SQL,
    "product_returns": PRODUCT_RETURNS_SQL,
    "channel_sales": CHANNEL_SALES_SQL,
    "conform_by_rules": CONFORM_BY_RULES_SQL,
}
