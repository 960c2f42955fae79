"""Reference SQL (DuckDB dialect) for reporting-year panels.

Each constant restates one job of ``reporting`` as plain SQL over the stored
tables, registered as views under their table names. The tests run both and
compare. Days are cut at UTC+05:30 with epoch arithmetic, so the SQL does not
depend on the database time zone.
"""

# Scoped orders of the reporting year (IST 2026) and their real lines.
YEAR_SCOPE = """
WITH o AS (
  SELECT *, coalesce(date_confirmed, date_add) AS t FROM mp_orders
  WHERE coalesce(date_confirmed, date_add) >= TIMESTAMPTZ '2025-12-31 18:30:00+00'
    AND coalesce(date_confirmed, date_add) <  TIMESTAMPTZ '2026-12-31 18:30:00+00'),
rl AS (
  SELECT l.* FROM mp_lines l JOIN o USING (order_id) WHERE NOT coalesce(l.is_discount_line, false)),
per AS (
  SELECT o.order_id, o.order_status, o.delivery_state, o.delivery_city,
    coalesce(bool_or(coalesce(rl.return_initiated, false)), false) AS returned,
    coalesce(bool_or(coalesce(rl.safety_claimed, false)), false) AS claimed,
    coalesce(bool_or(coalesce(rl.other_issues, false)), false) AS issue,
    coalesce(bool_or(coalesce(rl.return_initiated_compromised, false)), false) AS compromised
  FROM o LEFT JOIN rl USING (order_id)
  GROUP BY o.order_id, o.order_status, o.delivery_state, o.delivery_city)
"""

STATE_LABEL = "CASE WHEN delivery_state IS NULL OR trim(delivery_state) = '' THEN 'Not available' " \
              "ELSE trim(delivery_state) END"
CITY_LABEL = "CASE WHEN delivery_city IS NULL OR trim(delivery_city) = '' THEN 'Not available' " \
             "ELSE trim(delivery_city) END"

RETURN_RATE_BY_STATE = YEAR_SCOPE + f"""
SELECT CAST(row_number() OVER (ORDER BY returns DESC, orders DESC, state) AS INTEGER) AS rank,
       state, orders, returns,
       CASE WHEN orders = 0 THEN 0.0 ELSE CAST(returns AS DOUBLE) / orders * 100 END AS rate
FROM (SELECT {STATE_LABEL} AS state, count(*) AS orders, count(*) FILTER (WHERE returned) AS returns
      FROM per GROUP BY 1)
"""

CLAIM_RATE_BY_STATE = YEAR_SCOPE + f"""
SELECT CAST(row_number() OVER (ORDER BY claims DESC, orders DESC, state) AS INTEGER) AS rank,
       state, orders, claims,
       CASE WHEN orders = 0 THEN 0.0 ELSE CAST(claims AS DOUBLE) / orders * 100 END AS rate
FROM (SELECT {STATE_LABEL} AS state, count(*) AS orders, count(*) FILTER (WHERE claimed) AS claims
      FROM per GROUP BY 1)
"""

ISSUE_DISTRIBUTION = YEAR_SCOPE + """
, cat AS (
  SELECT CASE WHEN order_status = 'returned' THEN 'Returned' WHEN claimed THEN 'Safety Claimed'
              WHEN issue THEN 'Other Issues' ELSE 'No Issues' END AS category FROM per),
names(rank, category) AS (VALUES (1, 'No Issues'), (2, 'Returned'), (3, 'Safety Claimed'), (4, 'Other Issues'))
SELECT CAST(n.rank AS INTEGER) AS rank, n.category, count(c.category) AS orders
FROM names n LEFT JOIN cat c USING (category) GROUP BY n.rank, n.category
"""

THICKNESS_LABEL = """CASE lower(replace(coalesce(thickness, ''), ' ', ''))
  WHEN '1mm' THEN '1 mm' WHEN '1.5mm' THEN '1.5 mm' WHEN '2mm' THEN '2 mm' WHEN '3mm' THEN '3 mm'
  ELSE CASE WHEN thickness IS NULL OR trim(thickness) = '' THEN 'Not set' ELSE trim(thickness) END END"""

ORDERS_BY_THICKNESS = YEAR_SCOPE + f"""
SELECT {THICKNESS_LABEL} AS label, count(DISTINCT order_id) AS orders FROM rl GROUP BY 1
"""

ORDERS_BY_STATE = YEAR_SCOPE + f"""
SELECT {STATE_LABEL} AS label, count(*) AS orders FROM o GROUP BY 1
"""

ORDERS_BY_SKU = YEAR_SCOPE + """
SELECT CASE WHEN sku IS NULL OR trim(sku) = '' THEN 'Unknown SKU' ELSE trim(sku) END AS label,
       count(DISTINCT order_id) AS orders FROM rl GROUP BY 1
"""

ORDERS_BY_PRICE_BAND = YEAR_SCOPE + """
, b AS (SELECT CASE WHEN main_price_brutto IS NULL THEN 8 WHEN main_price_brutto >= 4000 THEN 7
                    WHEN main_price_brutto >= 3000 THEN 6 WHEN main_price_brutto >= 2500 THEN 5
                    WHEN main_price_brutto >= 2000 THEN 4 WHEN main_price_brutto >= 1500 THEN 3
                    WHEN main_price_brutto >= 1000 THEN 2 ELSE 1 END AS rank FROM o)
SELECT CAST(rank AS INTEGER) AS rank,
       ['Below 1000', '1000-1500', '1500-2000', '2000-2500', '2500-3000', '3000-4000', '>4000', 'Unknown'][rank]
         AS band,
       count(*) AS orders
FROM b GROUP BY rank
"""

RETURNS_SUMMARY = YEAR_SCOPE + """
SELECT total_orders, flagged, status_returned, compromised, pending,
       CASE WHEN total_orders = 0 THEN 0.0 ELSE CAST(flagged AS DOUBLE) / total_orders * 100 END AS return_rate,
       CASE WHEN flagged = 0 THEN 0.0 ELSE CAST(compromised AS DOUBLE) / flagged * 100 END AS compromise_rate,
       flagged / 365.0 AS flagged_per_day
FROM (SELECT count(*) AS total_orders, count(*) FILTER (WHERE returned) AS flagged,
             count(*) FILTER (WHERE order_status = 'returned') AS status_returned,
             count(*) FILTER (WHERE compromised) AS compromised,
             count(*) FILTER (WHERE returned AND order_status IS NOT NULL AND order_status <> 'returned') AS pending
      FROM per)
"""

CLAIMS_SUMMARY = YEAR_SCOPE + """
SELECT total_orders, claimed, status_returned, returned_claimed,
       CASE WHEN total_orders = 0 THEN 0.0 ELSE CAST(claimed AS DOUBLE) / total_orders * 100 END AS claim_rate,
       CASE WHEN status_returned = 0 THEN 0.0 ELSE CAST(returned_claimed AS DOUBLE) / status_returned * 100 END
         AS conversion_rate,
       claimed AS pending
FROM (SELECT count(*) AS total_orders, count(*) FILTER (WHERE claimed) AS claimed,
             count(*) FILTER (WHERE order_status = 'returned') AS status_returned,
             count(*) FILTER (WHERE claimed AND order_status = 'returned') AS returned_claimed
      FROM per)
"""

EXECUTIVE_SUMMARY = YEAR_SCOPE + """
SELECT total_orders, manufactured, cancelled, returned, claim_orders, issue_orders, open_returns,
       CASE WHEN total_orders = 0 THEN 0.0 ELSE CAST(returned AS DOUBLE) / total_orders * 100 END AS return_rate,
       claim_orders AS pending_claims, issue_orders AS pending_issues
FROM (SELECT count(*) AS total_orders,
             count(*) FILTER (WHERE order_status = 'manufactured') AS manufactured,
             count(*) FILTER (WHERE order_status = 'cancelled') AS cancelled,
             count(*) FILTER (WHERE order_status = 'returned') AS returned,
             count(*) FILTER (WHERE claimed) AS claim_orders,
             count(*) FILTER (WHERE issue) AS issue_orders,
             count(*) FILTER (WHERE returned AND order_status IS NOT NULL AND order_status <> 'returned')
               AS open_returns
      FROM per)
"""


def _rate_by_thickness(flag: str, name: str) -> str:
    return YEAR_SCOPE + f"""
, k AS (SELECT order_id, lower(replace(coalesce(thickness, ''), ' ', '')) AS key,
               coalesce({flag}, false) AS f FROM rl),
std(rank, key, thickness) AS (VALUES (1, '1mm', '1 mm'), (2, '1.5mm', '1.5 mm'), (3, '2mm', '2 mm'),
                                     (4, '3mm', '3 mm')),
agg AS (SELECT key, count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (WHERE f) AS {name}
        FROM k GROUP BY key)
SELECT CAST(s.rank AS INTEGER) AS rank, s.thickness, coalesce(a.orders, 0) AS orders,
       coalesce(a.{name}, 0) AS {name},
       CASE WHEN coalesce(a.orders, 0) = 0 THEN 0.0 ELSE CAST(a.{name} AS DOUBLE) / a.orders * 100 END AS rate
FROM std s LEFT JOIN agg a USING (key)
"""


RETURN_RATE_BY_THICKNESS = _rate_by_thickness("return_initiated", "returns")
CLAIM_RATE_BY_THICKNESS = _rate_by_thickness("safety_claimed", "claims")


def _line_labels(flag: str, col: str) -> str:
    return YEAR_SCOPE + f"""
SELECT CASE WHEN {col} IS NULL OR trim({col}) = '' THEN 'Not specified' ELSE trim({col}) END AS label,
       count(*) AS lines
FROM rl WHERE {flag} GROUP BY 1
"""


RETURN_REASONS = _line_labels("return_initiated", "return_initiated_reason")
RETURN_FOLLOWUPS = _line_labels("return_initiated", "return_initiated_followup_action")
CLAIM_ISSUES = _line_labels("safety_claimed", "safety_claim_issues")


def _by_status(flag: str) -> str:
    return YEAR_SCOPE + f"""
SELECT CAST(CASE order_status WHEN 'received' THEN 1 WHEN 'manufactured' THEN 2 WHEN 'cancelled' THEN 3
                 WHEN 'returned' THEN 4 ELSE 5 END AS INTEGER) AS rank,
       order_status, count(*) AS orders
FROM per WHERE {flag} GROUP BY order_status
"""


RETURNS_BY_STATUS = _by_status("returned")
CLAIMS_BY_STATUS = _by_status("claimed")


def _top_cities(flag: str, name: str) -> str:
    return YEAR_SCOPE + f"""
SELECT CAST(rank AS INTEGER) AS rank, city, {name} FROM (
  SELECT city, {name}, row_number() OVER (ORDER BY {name} DESC, city) AS rank
  FROM (SELECT {CITY_LABEL} AS city, count(*) AS {name} FROM per WHERE {flag} GROUP BY 1))
WHERE rank <= 20
"""


TOP_RETURN_CITIES = _top_cities("returned", "returns")
TOP_CLAIM_CITIES = _top_cities("claimed", "claims")

COMPROMISED_BREAKDOWN = YEAR_SCOPE + """
SELECT 'Compromised' AS label, count(*) FILTER (WHERE compromised) AS orders FROM per WHERE returned
UNION ALL
SELECT 'Not Compromised', count(*) FILTER (WHERE NOT compromised) FROM per WHERE returned
"""

LOCATION_FACETS = YEAR_SCOPE + """
SELECT DISTINCT 'state' AS kind, trim(delivery_state) AS value FROM o
WHERE delivery_state IS NOT NULL AND trim(delivery_state) <> ''
UNION
SELECT DISTINCT 'city', trim(delivery_city) FROM o WHERE delivery_city IS NOT NULL AND trim(delivery_city) <> ''
"""

IST_DAY = "(DATE '1970-01-01' + CAST(floor((epoch({ts}) + 19800) / 86400) AS INTEGER))"

ORDERS_TREND = f"""
WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) r(d)),
c AS (SELECT {IST_DAY.format(ts="coalesce(date_confirmed, date_add)")} AS d, count(*) AS n FROM mp_orders GROUP BY 1)
SELECT strftime(days.d, '%Y-%m-%d') AS day, strftime(days.d, '%d %b') AS label, coalesce(c.n, 0) AS orders
FROM days LEFT JOIN c USING (d)
"""

# Per-order rollup of the reporting year, as the case lists and order_rollup read it.
ROLLUP = YEAR_SCOPE + """
, agg AS (
  SELECT o.order_id, o.t, o.updated_at AS order_updated_at,
    count(rl.order_id) AS n_real,
    array_to_string(list_sort(list_distinct(list(CASE WHEN rl.order_id IS NULL THEN NULL
        WHEN rl.name IS NULL OR trim(rl.name) = '' THEN 'Unnamed product' ELSE trim(rl.name) END))), ' | ') AS products,
    array_to_string(list_sort(list_distinct(list(CASE WHEN rl.order_id IS NULL THEN NULL ELSE
        CASE lower(replace(coalesce(rl.thickness, ''), ' ', ''))
          WHEN '1mm' THEN '1 mm' WHEN '1.5mm' THEN '1.5 mm' WHEN '2mm' THEN '2 mm' WHEN '3mm' THEN '3 mm'
          ELSE CASE WHEN rl.thickness IS NULL OR trim(rl.thickness) = '' THEN 'Not set' ELSE trim(rl.thickness) END
        END END))), ', ') AS thicknesses,
    coalesce(sum(coalesce(rl.quantity, 0)), 0) AS quantity,
    array_to_string(list_sort(list_distinct(list(nullif(trim(rl.return_initiated_reason), '')))), ' | ') AS reasons,
    array_to_string(list_sort(list_distinct(list(nullif(trim(rl.return_initiated_followup_action), '')))), ' | ')
      AS followups,
    array_to_string(list_sort(list_distinct(list(nullif(trim(rl.safety_claim_issues), '')))), ' | ') AS issues,
    min(CASE WHEN rl.return_initiated THEN coalesce(rl.return_initiated_updated_at, rl.updated_at, o.t) END)
      AS return_at,
    min(CASE WHEN rl.safety_claimed THEN coalesce(rl.safety_claimed_updated_at, rl.updated_at, o.t) END) AS claim_at,
    greatest(o.t, o.updated_at, max(rl.updated_at), max(rl.return_initiated_updated_at),
             max(rl.return_initiated_compromised_updated_at)) AS return_last_updated,
    greatest(o.t, o.updated_at, max(rl.updated_at), max(rl.safety_claimed_updated_at)) AS claim_last_updated
  FROM o LEFT JOIN rl USING (order_id) GROUP BY o.order_id, o.t, o.updated_at),
r AS (
  SELECT o.order_id,
    coalesce(nullif(trim(o.delivery_fullname), ''), nullif(trim(o.user_login), ''), 'Unknown customer') AS customer,
    coalesce(nullif(trim(o.phone), ''), 'Not available') AS phone,
    coalesce(nullif(trim(o.delivery_state), ''), 'Not available') AS state,
    coalesce(nullif(trim(o.delivery_city), ''), 'Not available') AS city,
    CASE WHEN a.n_real = 0 THEN 'Unnamed product' ELSE a.products END AS products,
    CASE WHEN a.n_real = 0 THEN 'Not set' ELSE a.thicknesses END AS thicknesses,
    CAST(a.quantity AS DOUBLE) AS quantity, p.returned, p.claimed, p.issue, p.compromised,
    nullif(a.reasons, '') AS reasons, nullif(a.followups, '') AS followups, nullif(a.issues, '') AS claim_issues,
    a.return_at, a.claim_at, a.return_last_updated, a.claim_last_updated, o.order_status
  FROM o JOIN agg a USING (order_id) JOIN per p USING (order_id))
"""

ORDER_ROLLUP = ROLLUP + """
SELECT order_id, customer, phone, state, city, products, thicknesses, quantity, returned, claimed, issue, reasons,
       return_at FROM r
"""

RETURN_DETAILS = ROLLUP + """
SELECT CAST(row_number() OVER (ORDER BY return_last_updated DESC, order_id) AS INTEGER) AS rank,
       order_id, customer, phone, state, city, products, thicknesses, quantity,
       coalesce(reasons, 'Not specified') AS reasons, coalesce(followups, 'Not specified') AS followups,
       compromised, order_status, return_at, return_last_updated AS last_updated
FROM r WHERE returned
"""

PENDING_RETURNS = ROLLUP + """
SELECT CAST(row_number() OVER (ORDER BY return_last_updated DESC, order_id) AS INTEGER) AS rank,
       order_id, customer, phone, state, city, thicknesses, quantity,
       coalesce(reasons, 'Not specified') AS reasons, coalesce(followups, 'Not specified') AS followups,
       compromised, order_status, return_last_updated AS last_updated
FROM r WHERE returned AND order_status IS NOT NULL AND order_status <> 'returned'
"""

CLAIM_ORDER_DETAILS = ROLLUP + """
SELECT CAST(row_number() OVER (ORDER BY claim_last_updated DESC, order_id) AS INTEGER) AS rank,
       order_id, customer, phone, state, city, products, thicknesses, quantity, claimed,
       coalesce(claim_issues, 'Not specified') AS issues, order_status, claim_at, claim_last_updated AS last_updated
FROM r
"""

CLAIM_CASES = ROLLUP + """
SELECT CAST(row_number() OVER (ORDER BY claim_last_updated DESC, order_id) AS INTEGER) AS rank,
       order_id, customer, phone, state, city, products, thicknesses, quantity,
       coalesce(claim_issues, 'Not specified') AS issues, order_status, claim_last_updated AS last_updated
FROM r WHERE claimed
"""

RECENT_ACTIVITY = YEAR_SCOPE + """
, a AS (
  SELECT o.order_id,
    greatest(o.t, max(rl.updated_at), max(rl.return_initiated_updated_at), max(rl.safety_claimed_updated_at),
             max(rl.other_issue_updated_at)) AS last_touch,
    array_to_string(list_sort(list_distinct(list(nullif(trim(rl.thickness), '')))), ', ') AS th
  FROM o LEFT JOIN rl USING (order_id) GROUP BY o.order_id, o.t)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY a.last_touch DESC, o.order_id) AS INTEGER) AS rank, o.order_id,
    coalesce(nullif(trim(o.delivery_fullname), ''), nullif(trim(o.user_login), ''), 'Unknown customer') AS customer,
    coalesce(nullif(trim(o.delivery_state), ''), 'Not available') AS state, o.order_status,
    p.returned, p.claimed, p.issue, coalesce(nullif(a.th, ''), 'Not set') AS thicknesses, a.last_touch
  FROM o JOIN a USING (order_id) JOIN per p USING (order_id))
WHERE rank <= 20
"""


def _top_products(flag: str, name: str) -> str:
    return YEAR_SCOPE + f"""
, po AS (SELECT CASE WHEN name IS NULL OR trim(name) = '' THEN 'Unnamed product' ELSE trim(name) END AS product,
                order_id, bool_or(coalesce({flag}, false)) AS f FROM rl GROUP BY 1, 2),
pp AS (SELECT product, count(*) AS orders, count(*) FILTER (WHERE f) AS {name} FROM po GROUP BY product
       HAVING count(*) FILTER (WHERE f) > 0)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY CAST({name} AS DOUBLE) / orders * 100 DESC, {name} DESC, orders DESC,
                                 product) AS INTEGER) AS rank,
         product, orders, {name}, CAST({name} AS DOUBLE) / orders * 100 AS rate FROM pp)
WHERE rank <= 20
"""


TOP_RETURNING_PRODUCTS = _top_products("return_initiated", "returns")
TOP_CLAIM_PRODUCTS = _top_products("safety_claimed", "claims")


def _event_series(event: str, flag: str) -> str:
    return ROLLUP + f"""
, days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) x(d)),
ev AS (SELECT {IST_DAY.format(ts=event)} AS d FROM r WHERE {flag}),
daily AS (SELECT days.d, count(ev.d) AS n FROM days LEFT JOIN ev USING (d) GROUP BY days.d)
"""


RETURNS_TREND = _event_series("return_at", "returned") + """
SELECT strftime(date_trunc('week', d), '%Y-%m-%d') AS week, strftime(date_trunc('week', d), '%d %b') AS label,
       CAST(sum(n) AS BIGINT) AS returns
FROM daily GROUP BY 1, 2
"""

CLAIMS_TREND = _event_series("claim_at", "claimed") + """
SELECT strftime(d, '%Y-%m') AS month, strftime(date_trunc('month', d), '%b %Y') AS label,
       CAST(sum(n) AS BIGINT) AS claims
FROM daily GROUP BY 1, 2
"""

RETURNED_ORDERS_TREND = YEAR_SCOPE + f"""
, days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) x(d)),
ev AS (SELECT {IST_DAY.format(ts="coalesce(order_status_updated_at, updated_at, t)")} AS d FROM o
       WHERE order_status = 'returned')
SELECT strftime(days.d, '%Y-%m-%d') AS day, strftime(days.d, '%d %b') AS label, count(ev.d) AS returned
FROM days LEFT JOIN ev USING (d) GROUP BY days.d
"""

INPUT_GAP_TREND = YEAR_SCOPE + f"""
, days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) x(d)),
g AS (SELECT o.order_id, {IST_DAY.format(ts="o.t")} AS d,
             EXISTS (SELECT 1 FROM rl WHERE rl.order_id = o.order_id AND (rl.customer_width_in_inches IS NULL
                     OR rl.customer_length_in_inches IS NULL OR rl.corner_radius_and_notes IS NULL
                     OR trim(rl.corner_radius_and_notes) = '')) AS gap FROM o),
c AS (SELECT d, count(*) AS orders, count(*) FILTER (WHERE gap) AS gap_orders FROM g GROUP BY d)
SELECT strftime(days.d, '%Y-%m-%d') AS day, coalesce(orders, 0) AS orders, coalesce(gap_orders, 0) AS gap_orders,
       CASE WHEN coalesce(orders, 0) = 0 THEN 0.0 ELSE gap_orders * 100.0 / orders END AS pct
FROM days LEFT JOIN c USING (d)
"""

CLAIM_INSIGHTS = ROLLUP + f"""
, st AS (SELECT state, count(*) AS orders, count(*) FILTER (WHERE claimed) AS claims FROM r GROUP BY state),
th AS (SELECT k.rank, k.label, count(DISTINCT rl.order_id) FILTER (WHERE rl.safety_claimed) AS claims
       FROM (VALUES (1, '1mm', '1 mm'), (2, '1.5mm', '1.5 mm'), (3, '2mm', '2 mm'), (4, '3mm', '3 mm')) k(rank, key, label)
       LEFT JOIN rl ON lower(replace(coalesce(rl.thickness, ''), ' ', '')) = k.key GROUP BY k.rank, k.label),
pr AS (SELECT CASE WHEN name IS NULL OR trim(name) = '' THEN 'Unnamed product' ELSE trim(name) END AS product,
              count(DISTINCT order_id) AS claims FROM rl WHERE safety_claimed GROUP BY 1),
wd AS (SELECT dayname({IST_DAY.format(ts="claim_at")}) AS weekday, count(*) AS claims FROM r WHERE claimed GROUP BY 1)
SELECT 'state' AS insight, coalesce((SELECT state FROM st WHERE claims > 0 ORDER BY claims DESC, orders DESC, state
                                     LIMIT 1), 'No data') AS value,
       coalesce((SELECT claims FROM st WHERE claims > 0 ORDER BY claims DESC, orders DESC, state LIMIT 1), 0) AS claims
UNION ALL
SELECT 'thickness', coalesce((SELECT label FROM th WHERE claims > 0 ORDER BY claims DESC, rank LIMIT 1), 'No data'),
       coalesce((SELECT claims FROM th WHERE claims > 0 ORDER BY claims DESC, rank LIMIT 1), 0)
UNION ALL
SELECT 'product', coalesce((SELECT product FROM pr ORDER BY claims DESC, product LIMIT 1), 'No data'),
       coalesce((SELECT claims FROM pr ORDER BY claims DESC, product LIMIT 1), 0)
UNION ALL
SELECT 'weekday', coalesce((SELECT weekday FROM wd ORDER BY claims DESC, weekday LIMIT 1), 'No data'),
       coalesce((SELECT claims FROM wd ORDER BY claims DESC, weekday LIMIT 1), 0)
"""

# The returns summary over a filtered scope: Maharashtra orders with a real 2 mm line.
SCOPED_RETURNS_SUMMARY = RETURNS_SUMMARY.replace(
    "FROM per)",
    """FROM per WHERE delivery_state = 'Maharashtra' AND order_id IN (
        SELECT order_id FROM rl WHERE lower(replace(coalesce(thickness, ''), ' ', '')) = '2mm'))""")
