"""Reference SQL (DuckDB dialect) for order-list and direct-order jobs with fixed parameters."""

FILTER_ORDERS = """
SELECT order_id, delivery_fullname, user_login, delivery_state, order_status FROM mp_orders
WHERE (delivery_fullname ILIKE 'aarav%' OR user_login ILIKE 'aarav%')
  AND delivery_state = 'Maharashtra' AND order_status = 'manufactured'
  AND coalesce(date_confirmed, date_add) >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  AND coalesce(date_confirmed, date_add) < TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""

LINE_FILTER_ORDERS = """
SELECT line_id, order_id, thickness, quantity FROM mp_lines
WHERE lower(replace(coalesce(thickness, ''), ' ', '')) ILIKE '%2mm%'
  AND return_initiated = true AND quantity IS NOT NULL AND quantity >= 1
"""

SEARCH_ORDERS = """
SELECT o.order_id,
  coalesce(contains(lower(o.order_id), 'kala'), false) OR coalesce(contains(lower(o.phone), 'kala'), false)
  OR coalesce(contains(lower(o.user_login), 'kala'), false)
  OR coalesce(contains(lower(o.delivery_fullname), 'kala'), false)
  OR coalesce(contains(lower(o.delivery_city), 'kala'), false) AS header_hit
FROM mp_orders o
WHERE coalesce(contains(lower(o.order_id), 'kala'), false) OR coalesce(contains(lower(o.phone), 'kala'), false)
  OR coalesce(contains(lower(o.user_login), 'kala'), false)
  OR coalesce(contains(lower(o.delivery_fullname), 'kala'), false)
  OR coalesce(contains(lower(o.delivery_city), 'kala'), false)
  OR EXISTS (SELECT 1 FROM mp_lines l WHERE l.order_id = o.order_id
             AND (coalesce(contains(lower(l.sku), 'kala'), false) OR coalesce(contains(lower(l.name), 'kala'), false)))
"""

DASHBOARD_SCOPE = """
WITH o AS (
  SELECT * FROM mp_orders
  WHERE coalesce(date_confirmed, date_add) >= TIMESTAMPTZ '2025-12-31 18:30:00+00'
    AND coalesce(date_confirmed, date_add) <  TIMESTAMPTZ '2026-12-31 18:30:00+00'
    AND delivery_state = 'Maharashtra'),
rl AS (SELECT * FROM mp_lines WHERE NOT coalesce(is_discount_line, false))
SELECT o.order_id, (SELECT count(*) FROM mp_lines l WHERE l.order_id = o.order_id) AS n_lines FROM o
WHERE EXISTS (SELECT 1 FROM rl WHERE rl.order_id = o.order_id
              AND lower(replace(coalesce(rl.thickness, ''), ' ', '')) = '2mm')
  AND EXISTS (SELECT 1 FROM rl WHERE rl.order_id = o.order_id AND rl.return_initiated)
  AND NOT EXISTS (SELECT 1 FROM rl WHERE rl.order_id = o.order_id AND rl.return_initiated_compromised)
"""

TAG_LINES = """
SELECT l.line_id,
  list_filter([
    CASE WHEN lower(trim(o.priority)) = 'p1' THEN 'priority_p1' END,
    CASE WHEN lower(trim(o.priority)) = 'p2' THEN 'priority_p2' END,
    CASE WHEN lower(trim(o.priority)) = 'p3' THEN 'priority_p3' END,
    CASE WHEN o.payment_done > 4000 THEN 'payment_above_4000' END,
    CASE WHEN l.quantity > 1 THEN 'quantity_above_1' END,
    CASE WHEN l.is_round THEN 'round' END], lambda x: x IS NOT NULL) AS tags,
  list_filter([
    CASE WHEN lower(trim(o.priority)) = 'p1' THEN 'priority_p1' END,
    CASE WHEN lower(trim(o.priority)) = 'p2' THEN 'priority_p2' END,
    CASE WHEN lower(trim(o.priority)) = 'p3' THEN 'priority_p3' END,
    CASE WHEN o.payment_done > 4000 THEN 'payment_above_4000' END,
    CASE WHEN l.quantity > 1 THEN 'quantity_above_1' END,
    CASE WHEN l.is_round THEN 'round' END], lambda x: x IS NOT NULL)[1] AS first_tag
FROM mp_lines l LEFT JOIN mp_orders o USING (order_id)
"""

SHIPPING_WINDOWS = """
WITH w(window_key, s, e) AS (VALUES
  ('prime_today', TIMESTAMPTZ '2026-12-30 08:20:00+00', TIMESTAMPTZ '2026-12-31 08:20:00+00'),
  ('prime_tomorrow', TIMESTAMPTZ '2026-12-31 08:20:00+00', TIMESTAMPTZ '2027-01-01 08:20:00+00'),
  ('one_day_today', TIMESTAMPTZ '2026-12-29 04:30:00+00', TIMESTAMPTZ '2026-12-30 04:30:00+00'),
  ('one_day_tomorrow', TIMESTAMPTZ '2026-12-30 04:30:00+00', TIMESTAMPTZ '2026-12-31 04:30:00+00'),
  ('custom', TIMESTAMPTZ '2026-12-30 18:30:00+00', TIMESTAMPTZ '2026-12-31 18:30:00+00'))
SELECT o.order_id, w.window_key FROM mp_orders o JOIN w
  ON coalesce(o.date_confirmed, o.date_add) >= w.s AND coalesce(o.date_confirmed, o.date_add) < w.e
UNION ALL
SELECT order_id, 'all_date' FROM mp_orders
"""

DIRECT_YEAR = """
WITH d AS (
  SELECT *, coalesce(invoice_date,
                     DATE '1970-01-01' + CAST(floor((epoch(created_at) + 19800) / 86400) AS INTEGER)) AS dd
  FROM direct_orders WHERE deleted_at IS NULL),
s AS (SELECT * FROM d WHERE dd BETWEEN DATE '2026-01-01' AND DATE '2026-12-31')
"""

DIRECT_SUMMARY = DIRECT_YEAR + """
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE order_status = 'manufactured') AS manufactured,
       count(*) FILTER (WHERE order_status = 'other-issues') AS other_issues,
       count(*) FILTER (WHERE order_status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE order_status = 'on-hold') AS on_hold,
       count(*) / 365.0 AS per_day
FROM s
"""

DIRECT_FACETS = DIRECT_YEAR + """
SELECT DISTINCT 'state' AS kind, trim(state) AS value FROM s WHERE state IS NOT NULL AND trim(state) <> ''
UNION
SELECT DISTINCT 'city', trim(city) FROM s WHERE city IS NOT NULL AND trim(city) <> ''
"""

DIRECT_SCOPE = DIRECT_YEAR + """
SELECT order_id, state FROM s
WHERE order_status = 'manufactured' AND trim(state) ILIKE 'maha%'
  AND EXISTS (SELECT 1 FROM direct_items i WHERE i.order_id = s.order_id AND trim(i.thickness) ILIKE '%2mm%')
"""

FILTER_DIRECT_ORDERS = """
SELECT d.order_id, d.created_at FROM direct_orders d
WHERE d.deleted_at IS NULL
  AND (coalesce(contains(lower(d.order_id), '4000'), false) OR coalesce(contains(lower(d.awb), '4000'), false)
       OR coalesce(contains(lower(d.mobile), '4000'), false)
       OR coalesce(contains(lower(d.customer_name), '4000'), false)
       OR coalesce(contains(lower(d.pincode), '4000'), false))
  AND d.order_status = 'confirmed'
  AND d.created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND d.created_at <= TIMESTAMPTZ '2026-06-30 23:59:59+00'
  AND EXISTS (SELECT 1 FROM direct_items i WHERE i.order_id = d.order_id AND contains(lower(i.item), 'cover'))
  AND EXISTS (SELECT 1 FROM direct_items i WHERE i.order_id = d.order_id AND i.quantity = 1)
"""

SOFT_DELETE_DIRECT_ORDERS = """
WITH r AS (SELECT DISTINCT request_id, order_id, received_at FROM edit_requests WHERE kind = 'direct_delete'),
first AS (SELECT order_id, min(received_at) AS t FROM r GROUP BY order_id)
SELECT d.order_id, coalesce(d.deleted_at, f.t) AS deleted_at FROM direct_orders d LEFT JOIN first f USING (order_id)
"""


LIST_ORDER = "date_confirmed DESC NULLS LAST, date_add DESC NULLS LAST, order_id"


def _worklist(where_lines: str, where_orders: str, all_lines: bool) -> str:
    lines = "mp_lines" if all_lines else f"(SELECT * FROM mp_lines WHERE {where_lines})"
    return f"""
WITH o AS (SELECT * FROM mp_orders WHERE {where_orders}),
ids AS (SELECT order_id, list_sort(list(line_id)) AS line_ids FROM {lines} GROUP BY order_id)
SELECT CAST(row_number() OVER (ORDER BY {LIST_ORDER.replace('date_', 'o.date_').replace('order_id', 'o.order_id')})
            AS INTEGER) AS rank,
       o.order_id, coalesce(ids.line_ids, []::BIGINT[]) AS line_ids
FROM o LEFT JOIN ids USING (order_id)
"""


ISSUES_WORKLIST = _worklist("other_issues", "order_id IN (SELECT order_id FROM mp_lines WHERE other_issues)", False)
RETURNS_WORKLIST = _worklist("return_initiated",
                             "order_id IN (SELECT order_id FROM mp_lines WHERE return_initiated)", False)
CLAIMS_WORKLIST = _worklist("true", "order_status = 'returned'", True)

PAGE_ORDERS = f"""
WITH top AS (SELECT order_id, row_number() OVER (ORDER BY {LIST_ORDER}) AS rank FROM mp_orders
             QUALIFY rank <= 100),
ls AS (SELECT order_id, list_sort(list({{'line_id': line_id, 'sku': sku, 'quantity': quantity}})) AS lines
       FROM mp_lines WHERE order_id IN (SELECT order_id FROM top) GROUP BY order_id)
SELECT CAST(top.rank AS INTEGER) AS rank, top.order_id, coalesce(ls.lines, []) AS lines,
       coalesce(ri.review_confidence, 0) AS review_confidence,
       (SELECT count(*) FROM mp_orders) AS total_orders,
       CAST(ceil((SELECT count(*) FROM mp_orders) / 100.0) AS BIGINT) AS pages
FROM top LEFT JOIN ls USING (order_id) LEFT JOIN review_intents ri USING (order_id)
"""

REQUESTED_IDS = """
WITH req AS (SELECT DISTINCT request_id, received_at, body FROM edit_requests WHERE kind = 'review_status'),
ids AS (SELECT received_at, request_id, u.i AS list_pos, trim(u.v) AS order_id
        FROM req, unnest(CAST(json_extract_string(body, '$.order_ids') AS VARCHAR[])) WITH ORDINALITY AS u(v, i)),
pos AS (SELECT row_number() OVER (ORDER BY received_at, request_id, list_pos) AS pos, order_id FROM ids
        WHERE order_id IS NOT NULL AND order_id <> '')
"""

LOOKUP_ORDERS = REQUESTED_IDS + """
, f AS (SELECT pos, order_id, order_id IN (SELECT order_id FROM mp_orders) AS found FROM pos)
SELECT CAST(pos AS BIGINT) AS pos, order_id, found,
       NOT found AND pos = min(pos) OVER (PARTITION BY order_id) AS first_missing
FROM f
"""

CHANGED_ORDERS = REQUESTED_IDS + """
, seen AS (SELECT order_id, min(pos) AS first_pos FROM pos GROUP BY order_id),
ranked AS (SELECT order_id, row_number() OVER (ORDER BY first_pos, order_id) AS seen_rank FROM seen),
lc AS (SELECT o.order_id, greatest(o.updated_at, (SELECT max(updated_at) FROM mp_lines l WHERE l.order_id = o.order_id),
                                   (SELECT max(updated_at) FROM review_intents r WHERE r.order_id = o.order_id))
              AS last_change FROM mp_orders o)
SELECT r.order_id, CAST(r.seen_rank AS BIGINT) AS seen_rank, lc.order_id IS NULL AS missing, lc.last_change
FROM ranked r LEFT JOIN lc USING (order_id)
WHERE lc.order_id IS NULL OR (lc.last_change > TIMESTAMPTZ '2026-06-01 00:00:00+00'
                              AND lc.last_change <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
"""

REVIEW_QUEUE = """
WITH s AS (SELECT state_code, state_name, followup_days, lower(trim(state_name)) AS alias FROM state_followups
           UNION SELECT state_code, state_name, followup_days, lower(trim(state_code)) FROM state_followups),
o AS (SELECT o.*, coalesce(o.date_confirmed, o.date_add) AS t, s.state_code, s.state_name
      FROM mp_orders o JOIN s ON lower(trim(o.delivery_state)) = s.alias
      WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('cancelled', 'returned')
        AND coalesce(o.date_confirmed, o.date_add)
            <= TIMESTAMPTZ '2026-12-31 12:00:00+00' - to_days(CAST(s.followup_days AS INTEGER))),
rl AS (SELECT * FROM mp_lines WHERE NOT coalesce(is_discount_line, false)),
ls AS (SELECT order_id,
         array_to_string(list(nullif(trim(name), '') ORDER BY line_id) FILTER (WHERE nullif(trim(name), '') IS NOT NULL),
                         ', ') AS names,
         array_to_string(list(CASE WHEN quantity = floor(quantity) THEN CAST(CAST(quantity AS BIGINT) AS VARCHAR)
                                   ELSE CAST(quantity AS VARCHAR) END ORDER BY line_id)
                         FILTER (WHERE quantity IS NOT NULL), ', ') AS qty,
         array_to_string(list_sort(list_distinct(list(nullif(trim(thickness), '')))), ', ') AS th,
         bool_or(coalesce(is_round, false)) AS rnd,
         bool_or(coalesce(contains(lower(corner_radius_and_notes), '[special]'), false)) AS special
       FROM rl GROUP BY order_id),
q AS (
  SELECT o.order_id, o.t, coalesce(nullif(trim(o.delivery_fullname), ''), nullif(trim(o.user_login), ''),
                                   'Not available') AS customer,
    coalesce(o.phone, '') AS phone, o.state_code, o.state_name,
    coalesce(nullif(ls.names, ''), nullif(trim(o.main_product_name), ''), 'Not available') AS products,
    coalesce(nullif(ls.qty, ''), 'Not set') AS quantities, coalesce(nullif(ls.th, ''), 'Not set') AS thicknesses,
    coalesce(ls.rnd, false) AS has_round, coalesce(ls.special, false) AS has_special,
    coalesce(ri.review_confidence, 0) AS review_confidence,
    coalesce(ri.review_request_status, 'not-requested') AS review_request_status
  FROM o LEFT JOIN ls USING (order_id) LEFT JOIN review_intents ri USING (order_id))
SELECT CAST(row_number() OVER (ORDER BY (DATE '1970-01-01' + CAST(floor((epoch(t) + 19800) / 86400) AS INTEGER)) DESC,
                                        state_name, review_confidence DESC, t DESC, order_id) AS INTEGER) AS rank,
       order_id, customer, phone, state_code, state_name, products, quantities, thicknesses, has_round, has_special,
       review_confidence, review_request_status
FROM q
"""


def _repeat(key: str, display: str, where: str = "true") -> str:
    return f"""
WITH m AS (SELECT {key} AS key, order_id, coalesce(date_confirmed, date_add) AS t, {display} AS display
           FROM mp_orders WHERE {where}),
m2 AS (SELECT * FROM m WHERE key IS NOT NULL),
g AS (SELECT key, count(*) AS group_size, arg_max(display, (t, order_id)) AS display_name FROM m2 GROUP BY key
      HAVING count(*) >= 2),
gr AS (SELECT *, row_number() OVER (ORDER BY group_size DESC, display_name, key) AS group_rank FROM g),
p AS (SELECT order_id, array_to_string(list_sort(list_distinct(list(coalesce(nullif(trim(sku), ''),
                                                                       nullif(trim(name), ''), 'Product')))), ' | ')
             AS products
      FROM mp_lines WHERE NOT coalesce(is_discount_line, false) GROUP BY order_id)
SELECT m2.key, CAST(gr.group_rank AS INTEGER) AS group_rank, gr.group_size, gr.display_name, m2.order_id,
       CAST(row_number() OVER (PARTITION BY m2.key ORDER BY m2.t DESC, m2.order_id DESC) AS INTEGER) AS member_rank,
       p.products
FROM m2 JOIN gr USING (key) LEFT JOIN p USING (order_id)
"""


REPEAT_CUSTOMERS_BY_PHONE = _repeat("nullif(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g'), '')", "trim(phone)")
REPEAT_CUSTOMERS_BY_ADDRESS = _repeat(
    "nullif(concat_ws('|', nullif(lower(trim(delivery_address)), ''), nullif(lower(trim(delivery_city)), ''), "
    "nullif(lower(trim(delivery_state)), ''), nullif(lower(trim(delivery_postcode)), '')), '')",
    "concat_ws(', ', coalesce(trim(delivery_address), ''), coalesce(trim(delivery_city), ''), "
    "coalesce(trim(delivery_state), ''), coalesce(trim(delivery_postcode), ''))")

DIRECT_TRENDS = DIRECT_YEAR + """
, days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) x(d)),
a AS (SELECT dd AS d, count(*) AS n FROM s GROUP BY 1),
b AS (SELECT coalesce(DATE '1970-01-01' + CAST(floor((epoch(updated_at) + 19800) / 86400) AS INTEGER), dd) AS d,
             count(*) AS n FROM s WHERE order_status = 'other-issues' GROUP BY 1)
SELECT strftime(days.d, '%Y-%m-%d') AS day, strftime(days.d, '%d %b') AS label, coalesce(a.n, 0) AS orders,
       coalesce(b.n, 0) AS other_issues
FROM days LEFT JOIN a USING (d) LEFT JOIN b USING (d)
"""

DIRECT_BREAKDOWNS = DIRECT_YEAR + """
, rows AS (
  SELECT 'state' AS dimension, order_id,
         CASE WHEN state IS NULL OR trim(state) = '' THEN 'Not available' ELSE trim(state) END AS label FROM s
  UNION ALL
  SELECT 'city', order_id, CASE WHEN city IS NULL OR trim(city) = '' THEN 'Not available' ELSE trim(city) END FROM s
  UNION ALL
  SELECT 'thickness', i.order_id, CASE lower(replace(coalesce(i.thickness, ''), ' ', ''))
      WHEN '1mm' THEN '1 mm' WHEN '1.5mm' THEN '1.5 mm' WHEN '2mm' THEN '2 mm' WHEN '3mm' THEN '3 mm'
      ELSE CASE WHEN i.thickness IS NULL OR trim(i.thickness) = '' THEN 'Not set' ELSE trim(i.thickness) END END
  FROM direct_items i JOIN s USING (order_id)),
c AS (SELECT dimension, label, count(DISTINCT order_id) AS orders FROM rows GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY orders DESC, label) AS rank FROM c)
SELECT dimension, CAST(rank AS INTEGER) AS rank, label, orders FROM r WHERE rank <= 10
UNION ALL
SELECT dimension, 11, 'Others', CAST(sum(orders) AS BIGINT) FROM r WHERE rank > 10 GROUP BY dimension
HAVING sum(orders) > 0
"""

PAGE_DIRECT_ORDERS = """
WITH live AS (SELECT * FROM direct_orders WHERE deleted_at IS NULL),
top AS (SELECT order_id, row_number() OVER (ORDER BY created_at DESC, order_id) AS rank FROM live QUALIFY rank <= 20),
it AS (SELECT order_id, list({'item': item, 'quantity': quantity, 'sku': sku} ORDER BY item_id) AS items
       FROM direct_items WHERE order_id IN (SELECT order_id FROM top) GROUP BY order_id)
SELECT CAST(top.rank AS INTEGER) AS rank, top.order_id, coalesce(it.items, []) AS items,
       (SELECT count(*) FROM live) AS total_orders
FROM top LEFT JOIN it USING (order_id)
"""

REPEAT_RETURNING_CUSTOMERS_BY_PHONE = _repeat(
    "nullif(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g'), '')", "trim(phone)",
    "order_id IN (SELECT order_id FROM mp_lines WHERE return_initiated)")

REVIEW_QUEUE_FILTERED = "WITH q AS (" + REVIEW_QUEUE + """)
SELECT * FROM q
WHERE (lower(state_code) = 'mh' OR lower(state_name) = 'mh') AND review_request_status = 'not-requested'
  AND review_confidence >= 50
  AND order_id IN (SELECT order_id FROM mp_lines WHERE NOT coalesce(is_discount_line, false)
                   AND coalesce(is_round, false))
"""

EXPORT_DIRECT_ORDERS = """
WITH live AS (SELECT * FROM direct_orders WHERE deleted_at IS NULL),
t AS (SELECT order_id, item_id,
        'Item: ' || coalesce(item, '') || ', Qty: ' || CAST(quantity AS VARCHAR)
        || CASE WHEN sku IS NOT NULL AND trim(sku) <> '' THEN ', SKU: ' || sku ELSE '' END
        || CASE WHEN dimension IS NOT NULL AND trim(dimension) <> '' THEN ', Dim: ' || dimension ELSE '' END
        || CASE WHEN weight IS NOT NULL THEN ', Weight: ' || printf('%.3f', weight) ELSE '' END
        || CASE WHEN amount IS NOT NULL THEN ', Amount: ' || printf('%.2f', amount) ELSE '' END AS piece
      FROM direct_items),
x AS (SELECT order_id, string_agg(piece, '; ' ORDER BY item_id) AS items_text FROM t GROUP BY order_id)
SELECT l.order_id, l.created_at, coalesce(x.items_text, '') AS items_text FROM live l LEFT JOIN x USING (order_id)
"""

REPEAT_CUSTOMERS_IN_RANGE = _repeat(
    "nullif(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g'), '')", "trim(phone)",
    "coalesce(date_confirmed, date_add) >= TIMESTAMPTZ '2026-01-01 00:00:00+00' "
    "AND coalesce(date_confirmed, date_add) < TIMESTAMPTZ '2026-07-01 00:00:00+00'")


def _export_value(name: str, kind: str) -> str:
    if kind == "double":
        return f"printf('%.2f', {name})"
    if kind == "timestamp":
        return f"strftime({name} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')"
    if kind == "date":
        return f"strftime({name}, '%Y-%m-%d')"
    return f"CAST({name} AS VARCHAR)"


# The 35 export columns and their stored types, in export order.
_EXPORT_COLUMNS = (
    ("order_id", "text"), ("source", "text"), ("order_status", "text"), ("payment_status", "text"),
    ("priority", "text"), ("amount", "double"), ("advance_amount", "double"), ("cod_amount", "double"),
    ("customer_name", "text"), ("mobile", "text"), ("alternate_mobile", "text"), ("email", "text"),
    ("alternate_email", "text"), ("address", "text"), ("landmark", "text"), ("city", "text"), ("state", "text"),
    ("country", "text"), ("pincode", "text"), ("remarks", "text"), ("issues", "text"), ("shipment_type", "text"),
    ("service_type", "text"), ("pickup_location", "text"), ("package_count", "text"), ("total_weight", "double"),
    ("length_cm", "double"), ("width_cm", "double"), ("height_cm", "double"), ("invoice_date", "date"),
    ("courier_name", "text"), ("awb", "text"), ("courier_status", "text"), ("created_at", "timestamp"),
)

DIRECT_ORDER_EXPORT_ROWS = "WITH e AS (" + EXPORT_DIRECT_ORDERS + """)
SELECT """ + ",\n       ".join(f"{_export_value('l.' + n, k)} AS {n}" for n, k in _EXPORT_COLUMNS) + """,
       e.items_text
FROM direct_orders l JOIN e USING (order_id) WHERE l.deleted_at IS NULL
"""
