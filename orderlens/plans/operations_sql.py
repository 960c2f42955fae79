"""Reference SQL (DuckDB dialect) for the operations-dashboard jobs.

Chart range: IST days 2026-12-02..2026-12-31, i.e. [2026-12-01 18:30, 2026-12-31 18:30) UTC.
``as_of`` is 2026-12-31 12:00 UTC; today began 2026-12-30 18:30 UTC.
"""

from orderlens.plans.reporting_sql import IST_DAY

CHART_START = "TIMESTAMPTZ '2026-12-01 18:30:00+00'"
CHART_END = "TIMESTAMPTZ '2026-12-31 18:30:00+00'"
ORDER_TIME = "coalesce(date_confirmed, date_add)"

LOCATION = """CASE WHEN concat_ws(' / ', nullif(trim(delivery_city), ''), nullif(trim(delivery_state), '')) = ''
  THEN 'Unknown' ELSE concat_ws(' / ', nullif(trim(delivery_city), ''), nullif(trim(delivery_state), '')) END"""


def _top7(slices: str, value: str) -> str:
    return f"""
WITH s AS ({slices}),
r AS (SELECT label, {value}, row_number() OVER (ORDER BY {value} DESC, label) AS rank FROM s)
SELECT CAST(rank AS INTEGER) AS rank, label, {value} FROM r WHERE rank <= 7
UNION ALL
SELECT 8, 'Others', CAST(sum({value}) AS BIGINT) FROM r WHERE rank > 7 HAVING sum({value}) > 0
"""


CHART_ORDERS = f"SELECT * FROM mp_orders WHERE {ORDER_TIME} >= {CHART_START} AND {ORDER_TIME} < {CHART_END}"
CHART_REAL_LINES = (f"SELECT l.* FROM mp_lines l JOIN ({CHART_ORDERS}) o USING (order_id) "
                    "WHERE NOT coalesce(l.is_discount_line, false)")

ORDERS_BY_LOCATION = _top7(f"SELECT {LOCATION} AS label, count(*) AS orders FROM ({CHART_ORDERS}) GROUP BY 1",
                           "orders")

LINES_BY_THICKNESS = _top7(
    "SELECT CASE WHEN thickness IS NULL OR trim(thickness) = '' THEN 'Unknown' ELSE trim(thickness) END AS label, "
    f"count(*) AS lines FROM ({CHART_REAL_LINES}) GROUP BY 1", "lines")

UNITS_BY_SKU = f"""
WITH s AS (
  SELECT CASE WHEN sku IS NULL OR trim(sku) = '' THEN 'Unknown' ELSE trim(sku) END AS label,
         sum(coalesce(quantity, 0)) AS raw
  FROM ({CHART_REAL_LINES}) GROUP BY 1 HAVING sum(coalesce(quantity, 0)) > 0),
r AS (SELECT label, CAST(round(raw) AS BIGINT) AS units, row_number() OVER (ORDER BY raw DESC, label) AS rank FROM s)
SELECT CAST(rank AS INTEGER) AS rank, label, units FROM r WHERE rank <= 7
UNION ALL
SELECT 8, 'Others', CAST(sum(units) AS BIGINT) FROM r WHERE rank > 7 HAVING sum(units) > 0
"""

RETURNS_BY_LOCATION = _top7(
    f"""SELECT {LOCATION} AS label, count(*) AS orders FROM mp_orders o
        WHERE EXISTS (SELECT 1 FROM mp_lines l WHERE l.order_id = o.order_id AND l.return_initiated
                      AND l.return_initiated_updated_at >= {CHART_START}
                      AND l.return_initiated_updated_at < {CHART_END})
        GROUP BY 1""", "orders")

PERIODS = """periods(ord, period, s, e) AS (VALUES
  (0, 'today', TIMESTAMPTZ '2026-12-30 18:30:00+00', TIMESTAMPTZ '2026-12-31 12:00:00+00'),
  (1, 'yesterday', TIMESTAMPTZ '2026-12-29 18:30:00+00', TIMESTAMPTZ '2026-12-30 18:30:00+00'),
  (2, 'last_3_days', TIMESTAMPTZ '2026-12-28 18:30:00+00', TIMESTAMPTZ '2026-12-31 12:00:00+00'),
  (3, 'last_7_days', TIMESTAMPTZ '2026-12-24 18:30:00+00', TIMESTAMPTZ '2026-12-31 12:00:00+00'),
  (4, 'last_15_days', TIMESTAMPTZ '2026-12-16 18:30:00+00', TIMESTAMPTZ '2026-12-31 12:00:00+00'),
  (5, 'last_30_days', TIMESTAMPTZ '2026-12-01 18:30:00+00', TIMESTAMPTZ '2026-12-31 12:00:00+00'))"""

EVENTS = f"""ev(metric, ts, order_id) AS (
  SELECT 'orders', {ORDER_TIME}, order_id FROM mp_orders
  UNION ALL SELECT 'returns', return_initiated_updated_at, order_id FROM mp_lines WHERE return_initiated
  UNION ALL SELECT 'claims', safety_claimed_updated_at, order_id FROM mp_lines WHERE safety_claimed
  UNION ALL SELECT 'issues', other_issue_updated_at, order_id FROM mp_lines WHERE other_issues)"""

PERIOD_ACTIVITY = f"""
WITH {PERIODS}, {EVENTS}
SELECT p.period,
  count(DISTINCT ev.order_id) FILTER (WHERE ev.metric = 'orders') AS orders,
  count(DISTINCT ev.order_id) FILTER (WHERE ev.metric = 'returns') AS returns,
  count(DISTINCT ev.order_id) FILTER (WHERE ev.metric = 'claims') AS claims,
  count(DISTINCT ev.order_id) FILTER (WHERE ev.metric = 'issues') AS issues
FROM periods p LEFT JOIN ev ON ev.ts >= p.s AND ev.ts < p.e
GROUP BY p.ord, p.period
"""

MISSING = ("l.customer_width_in_inches IS NULL AND l.customer_length_in_inches IS NULL "
           "AND (l.corner_radius_and_notes IS NULL OR trim(l.corner_radius_and_notes) = '')")
INCOMPLETE = ("(l.customer_width_in_inches IS NULL OR l.customer_length_in_inches IS NULL "
              "OR l.corner_radius_and_notes IS NULL OR trim(l.corner_radius_and_notes) = '')")

PERIOD_MISSING_INPUTS = f"""
WITH {PERIODS},
rl AS (SELECT l.*, {ORDER_TIME} AS t FROM mp_lines l JOIN mp_orders o USING (order_id)
       WHERE NOT coalesce(l.is_discount_line, false))
SELECT p.period, count(rl.order_id) FILTER (WHERE {MISSING.replace('l.', 'rl.')}) AS missing_lines,
       count(rl.order_id) AS total_lines,
       CASE WHEN count(rl.order_id) = 0 THEN 0.0
            ELSE CAST(count(rl.order_id) FILTER (WHERE {MISSING.replace('l.', 'rl.')}) AS DOUBLE)
                 / count(rl.order_id) * 100
       END AS missing_rate
FROM periods p LEFT JOIN rl ON rl.t >= p.s AND rl.t < p.e
GROUP BY p.ord, p.period
"""

CHART_DAYS = ("days AS (SELECT CAST(d AS DATE) AS d FROM "
              "range(DATE '2026-12-02', DATE '2027-01-01', INTERVAL 1 DAY) r(d))")

DAILY_ACTIVITY = f"""
WITH {CHART_DAYS}, {EVENTS},
c AS (SELECT {IST_DAY.format(ts='ts')} AS d,
        count(DISTINCT order_id) FILTER (WHERE metric = 'orders') AS orders,
        count(DISTINCT order_id) FILTER (WHERE metric = 'returns') AS returns,
        count(DISTINCT order_id) FILTER (WHERE metric = 'claims') AS claims,
        count(DISTINCT order_id) FILTER (WHERE metric = 'issues') AS issues
      FROM ev WHERE ts IS NOT NULL GROUP BY 1)
SELECT strftime(days.d, '%Y-%m-%d') AS day, strftime(days.d, '%d %b') AS label,
       coalesce(orders, 0) AS orders, coalesce(returns, 0) AS returns, coalesce(claims, 0) AS claims,
       coalesce(issues, 0) AS issues
FROM days LEFT JOIN c USING (d)
"""

DAILY_INCOMPLETE_LINES = f"""
WITH {CHART_DAYS},
c AS (SELECT {IST_DAY.format(ts=ORDER_TIME)} AS d, count(*) FILTER (WHERE {INCOMPLETE}) AS incomplete_lines,
             count(*) AS total_lines
      FROM mp_lines l JOIN mp_orders o USING (order_id) WHERE NOT coalesce(l.is_discount_line, false) GROUP BY 1)
SELECT strftime(days.d, '%Y-%m-%d') AS day, coalesce(incomplete_lines, 0) AS incomplete_lines,
       coalesce(total_lines, 0) AS total_lines,
       CASE WHEN coalesce(total_lines, 0) = 0 THEN 0.0 ELSE CAST(incomplete_lines AS DOUBLE) / total_lines * 100 END
         AS rate
FROM days LEFT JOIN c USING (d)
"""

BUSINESS_DAY_RISK = f"""
WITH b(key, label, s, e) AS (VALUES
  ('2026-12-31-1330', 'Today', TIMESTAMPTZ '2026-12-31 08:00:00+00', TIMESTAMPTZ '2026-12-31 12:00:00+00'),
  ('2026-12-30-1330', 'Yesterday', TIMESTAMPTZ '2026-12-30 08:00:00+00', TIMESTAMPTZ '2026-12-31 08:00:00+00'),
  ('2026-12-29-1330', '30 Dec', TIMESTAMPTZ '2026-12-29 08:00:00+00', TIMESTAMPTZ '2026-12-30 08:00:00+00'),
  ('2026-12-28-1330', '29 Dec', TIMESTAMPTZ '2026-12-28 08:00:00+00', TIMESTAMPTZ '2026-12-29 08:00:00+00'),
  ('2026-12-27-1330', '28 Dec', TIMESTAMPTZ '2026-12-27 08:00:00+00', TIMESTAMPTZ '2026-12-28 08:00:00+00'),
  ('2026-12-26-1330', '27 Dec', TIMESTAMPTZ '2026-12-26 08:00:00+00', TIMESTAMPTZ '2026-12-27 08:00:00+00'),
  ('2026-12-25-1330', '26 Dec', TIMESTAMPTZ '2026-12-25 08:00:00+00', TIMESTAMPTZ '2026-12-26 08:00:00+00')),
o AS (SELECT b.key, m.order_id FROM b JOIN mp_orders m
      ON {ORDER_TIME.replace('date_', 'm.date_')} >= b.s AND {ORDER_TIME.replace('date_', 'm.date_')} < b.e),
n AS (SELECT key, count(*) AS orders FROM o GROUP BY key),
ml AS (SELECT o.key, count(*) AS missing_lines FROM o JOIN mp_lines l USING (order_id)
       WHERE NOT coalesce(l.is_discount_line, false) AND {MISSING} GROUP BY o.key)
SELECT b.key, b.label, coalesce(n.orders, 0) AS orders, coalesce(ml.missing_lines, 0) AS missing_lines,
       CASE WHEN coalesce(n.orders, 0) = 0 THEN 0.0 ELSE CAST(coalesce(ml.missing_lines, 0) AS DOUBLE) / n.orders * 100
       END AS risk
FROM b LEFT JOIN n USING (key) LEFT JOIN ml USING (key)
"""
