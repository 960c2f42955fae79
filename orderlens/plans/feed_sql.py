"""Reference SQL (DuckDB dialect) for the feed import jobs.

Envelopes apply in ``fetched_at``, then ``envelope_id`` order and, inside a
body, in array order; invalid JSON and statuses other than SUCCESS are
rejected whole.
"""

from orderlens.plans.ingest_sql import CATALOG

ELEMENTS = """
WITH env AS (SELECT * FROM feed_envelopes
             WHERE json_valid(body) AND json_extract_string(body, '$.status') = 'SUCCESS'),
el AS (SELECT e.envelope_id, e.fetched_at, e.origin, e.window_from, CAST(u.i AS INTEGER) AS pos, u.o
       FROM env e, unnest(CAST(coalesce(json_extract(e.body, '$.orders'), '[]') AS JSON[])) WITH ORDINALITY AS u(o, i))
"""

FED_ORDERS = ELEMENTS + """
, fo AS (SELECT envelope_id, fetched_at, pos, o,
    nullif(json_extract_string(o, '$.external_order_id'), '') AS order_id,
    coalesce(TRY_CAST(json_extract(o, '$.order_id') AS BIGINT), 0) AS feed_order_id,
    nullif(json_extract_string(o, '$.phone'), '') AS phone,
    nullif(json_extract_string(o, '$.delivery_state'), '') AS delivery_state,
    CASE WHEN coalesce(TRY_CAST(json_extract(o, '$.date_confirmed') AS BIGINT), 0) <> 0
         THEN to_timestamp(TRY_CAST(json_extract(o, '$.date_confirmed') AS BIGINT)) END AS date_confirmed,
    CASE WHEN coalesce(TRY_CAST(json_extract(o, '$.date_add') AS BIGINT), 0) <> 0
         THEN to_timestamp(TRY_CAST(json_extract(o, '$.date_add') AS BIGINT)) END AS date_add,
    coalesce(TRY_CAST(json_extract(o, '$.payment_done') AS DOUBLE), 0) AS payment_done
  FROM el)
"""

IMPORT_ORDER_FEED = FED_ORDERS + """
, last AS (SELECT * FROM fo WHERE order_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, envelope_id DESC, pos DESC) = 1),
first AS (SELECT * FROM fo WHERE order_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at, envelope_id, pos) = 1),
fsku AS (SELECT f.order_id, upper(trim(json_extract_string(p.v, '$.sku'))) AS sku
         FROM first f, unnest(CAST(coalesce(json_extract(f.o, '$.products'), '[]') AS JSON[])) AS p(v)),
rules AS (SELECT DISTINCT lower(trim(priority_key)) AS priority, upper(trim(v)) AS sku
          FROM priority_rules, unnest(sku_values) AS u(v)),
pri AS (SELECT f.order_id, min(r.priority) AS priority FROM fsku f JOIN rules r USING (sku)
        WHERE f.sku <> '' AND r.priority IN ('p1', 'p2', 'p3', 'p4') GROUP BY f.order_id)
SELECT coalesce(m.order_id, l.order_id) AS order_id,
       CASE WHEN l.order_id IS NOT NULL THEN l.feed_order_id ELSE m.feed_order_id END AS feed_order_id,
       CASE WHEN l.order_id IS NOT NULL THEN l.phone ELSE m.phone END AS phone,
       CASE WHEN l.order_id IS NOT NULL THEN l.delivery_state ELSE m.delivery_state END AS delivery_state,
       CASE WHEN l.order_id IS NOT NULL THEN l.date_confirmed ELSE m.date_confirmed END AS date_confirmed,
       CASE WHEN l.order_id IS NOT NULL THEN l.date_add ELSE m.date_add END AS date_add,
       CASE WHEN l.order_id IS NOT NULL THEN l.payment_done ELSE m.payment_done END AS payment_done,
       CASE WHEN m.order_id IS NULL THEN coalesce(pri.priority, 'p3') ELSE m.priority END AS priority,
       CASE WHEN m.order_id IS NULL THEN 'received' ELSE m.order_status END AS order_status,
       m.order_id IS NULL AS inserted
FROM mp_orders m FULL OUTER JOIN last l USING (order_id) LEFT JOIN pri ON pri.order_id = l.order_id
"""

IMPORT_FEED_LINES = ELEMENTS + """
, fl AS (SELECT el.fetched_at, el.envelope_id, el.pos AS opos,
    TRY_CAST(json_extract(p.v, '$.order_product_id') AS BIGINT) AS line_id,
    nullif(json_extract_string(el.o, '$.external_order_id'), '') AS order_id,
    CAST(p.i AS INTEGER) AS pos,
    nullif(json_extract_string(p.v, '$.sku'), '') AS sku,
    nullif(coalesce(TRY_CAST(json_extract(p.v, '$.price_brutto') AS DOUBLE), 0), 0) AS price_brutto,
    nullif(coalesce(TRY_CAST(json_extract(p.v, '$.quantity') AS DOUBLE), 0), 0) AS quantity,
    coalesce(json_extract_string(p.v, '$.sku'), '') = ''
      OR coalesce(TRY_CAST(json_extract(p.v, '$.price_brutto') AS DOUBLE), 0) < 0
      OR contains(lower(coalesce(json_extract_string(p.v, '$.name'), '')), 'discount') AS is_discount_line
  FROM el, unnest(CAST(coalesce(json_extract(el.o, '$.products'), '[]') AS JSON[])) WITH ORDINALITY AS p(v, i)),
last AS (SELECT * FROM fl WHERE line_id IS NOT NULL AND order_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY fetched_at DESC, envelope_id DESC, opos DESC) = 1),
cat AS (""" + CATALOG + """),
en AS (SELECT l.*, c.thickness AS th, c.width_in_inches AS wi, c.length_in_mm AS lm, c.is_round AS rnd
       FROM last l LEFT JOIN cat c ON NOT l.is_discount_line AND c.sku = upper(trim(replace(l.sku, chr(65279), ''))))
SELECT coalesce(s.line_id, en.line_id) AS line_id,
       CASE WHEN en.line_id IS NOT NULL THEN en.order_id ELSE s.order_id END AS order_id,
       CASE WHEN en.line_id IS NOT NULL THEN en.pos ELSE s.pos END AS pos,
       CASE WHEN en.line_id IS NOT NULL THEN en.sku ELSE s.sku END AS sku,
       CASE WHEN en.line_id IS NOT NULL THEN en.price_brutto ELSE s.price_brutto END AS price_brutto,
       CASE WHEN en.line_id IS NOT NULL THEN en.quantity ELSE s.quantity END AS quantity,
       CASE WHEN en.line_id IS NOT NULL THEN en.is_discount_line ELSE s.is_discount_line END AS is_discount_line,
       CASE WHEN en.line_id IS NOT NULL THEN nullif(en.th, '') ELSE s.thickness END AS thickness,
       CASE WHEN en.line_id IS NOT NULL THEN nullif(en.wi, 0) ELSE s.default_width_in_inches END
         AS default_width_in_inches,
       CASE WHEN en.line_id IS NOT NULL THEN nullif(en.lm, 0) ELSE s.default_length_in_mm END AS default_length_in_mm,
       CASE WHEN en.line_id IS NOT NULL THEN coalesce(en.rnd, false) ELSE s.is_round END AS is_round,
       s.return_initiated
FROM mp_lines s FULL OUTER JOIN en USING (line_id)
"""

LOOKBACK_SPLIT = ELEMENTS + """
SELECT envelope_id, pos, json_extract_string(o, '$.external_order_id') AS order_id,
       CASE WHEN coalesce(TRY_CAST(json_extract(o, '$.date_confirmed') AS BIGINT), 0) <> 0
            THEN to_timestamp(TRY_CAST(json_extract(o, '$.date_confirmed') AS BIGINT)) END AS date_confirmed,
       coalesce(TRY_CAST(json_extract(o, '$.confirmed') AS BOOLEAN), false)
         AND coalesce(to_timestamp(TRY_CAST(json_extract(o, '$.date_confirmed') AS BIGINT)) >= window_from
                      AND TRY_CAST(json_extract(o, '$.date_confirmed') AS BIGINT) <> 0, false) AS in_window
FROM el WHERE origin = 'sync'
"""

DROP_KNOWN_ORDERS = ELEMENTS + """
, known AS (SELECT order_id FROM mp_orders
            ORDER BY date_confirmed DESC NULLS LAST, date_add DESC NULLS LAST, order_id LIMIT 200)
SELECT envelope_id, pos, json_extract_string(o, '$.external_order_id') AS order_id FROM el
WHERE json_extract_string(o, '$.external_order_id') IS NULL
   OR json_extract_string(o, '$.external_order_id') NOT IN (SELECT order_id FROM known)
"""

IMPORT_REPORT = ELEMENTS + """
, lines AS (SELECT count(*) AS n FROM el, unnest(CAST(coalesce(json_extract(el.o, '$.products'), '[]') AS JSON[])) AS p(v))
SELECT count(*) AS orders_fetched,
       count(DISTINCT nullif(json_extract_string(o, '$.external_order_id'), '')) AS orders_upserted,
       (SELECT n FROM lines) AS lines,
       count(*) FILTER (WHERE nullif(json_extract_string(o, '$.external_order_id'), '') IS NULL)
         + (SELECT count(*) FROM feed_envelopes
            WHERE NOT json_valid(body) OR coalesce(json_extract_string(body, '$.status'), '') <> 'SUCCESS') AS errors
FROM el
"""

FEED_REJECTS = """
SELECT envelope_id, fetched_at, origin,
       CASE WHEN NOT json_valid(body) THEN 'invalid_json'
            ELSE 'status ' || coalesce(json_extract_string(body, '$.status'), 'missing') END AS reject_reason,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.error_code') END AS error_code,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.error_message') END AS error_message
FROM feed_envelopes WHERE NOT json_valid(body) OR coalesce(json_extract_string(body, '$.status'), '') <> 'SUCCESS'
"""

ORDER_CONFIRMATION_OUTBOX = ELEMENTS + """
, first AS (SELECT *, nullif(json_extract_string(o, '$.external_order_id'), '') AS order_id FROM el
            QUALIFY row_number() OVER (PARTITION BY nullif(json_extract_string(o, '$.external_order_id'), '')
                                       ORDER BY fetched_at, envelope_id, pos) = 1),
new AS (SELECT * FROM first WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM mp_orders)),
cat AS (""" + CATALOG + """),
p AS (SELECT n.order_id, CAST(u.i AS INTEGER) AS ppos,
             TRY_CAST(json_extract(u.v, '$.order_product_id') AS BIGINT) AS line_id,
             nullif(json_extract_string(u.v, '$.sku'), '') AS sku,
             nullif(coalesce(TRY_CAST(json_extract(u.v, '$.quantity') AS DOUBLE), 0), 0) AS quantity,
             coalesce(json_extract_string(u.v, '$.sku'), '') = ''
               OR coalesce(TRY_CAST(json_extract(u.v, '$.price_brutto') AS DOUBLE), 0) < 0
               OR contains(lower(coalesce(json_extract_string(u.v, '$.name'), '')), 'discount') AS disc
      FROM new n, unnest(CAST(coalesce(json_extract(n.o, '$.products'), '[]') AS JSON[])) WITH ORDINALITY AS u(v, i)),
t AS (SELECT p.order_id, p.ppos, p.line_id,
        '(Qty:' || CASE WHEN q = floor(q) THEN CAST(CAST(q AS BIGINT) AS VARCHAR) ELSE printf('%.1f', q) END ||
        CASE WHEN c.width_in_inches > 0 AND c.length_in_inches > 0 THEN ', ' ||
               CASE WHEN c.width_in_inches = floor(c.width_in_inches)
                    THEN CAST(CAST(c.width_in_inches AS BIGINT) AS VARCHAR) ELSE printf('%.1f', c.width_in_inches) END
               || ' x ' ||
               CASE WHEN c.length_in_inches = floor(c.length_in_inches)
                    THEN CAST(CAST(c.length_in_inches AS BIGINT) AS VARCHAR) ELSE printf('%.1f', c.length_in_inches) END
               || ' Inch' || CASE WHEN c.thickness IS NOT NULL AND c.thickness <> '' THEN ', ' || c.thickness || ' thick)'
                                  ELSE ')' END
             ELSE ', SKU: ' || p.sku || ')' END AS piece
      FROM (SELECT *, CASE WHEN quantity IS NULL OR quantity = 0 THEN 1.0 ELSE quantity END AS q FROM p
            WHERE NOT disc AND sku IS NOT NULL) p
      LEFT JOIN cat c ON c.sku = upper(trim(replace(p.sku, chr(65279), '')))),
d AS (SELECT order_id, string_agg(piece, ', ' ORDER BY ppos, line_id) AS details FROM t GROUP BY order_id),
m AS (SELECT n.order_id, regexp_replace(coalesce(nullif(json_extract_string(n.o, '$.phone'), ''), ''), '[^0-9]', '',
                                        'g') AS digits,
             nullif(json_extract_string(n.o, '$.delivery_fullname'), '') AS name FROM new n)
SELECT m.order_id, '+91' AS country_code, CASE WHEN length(digits) >= 10 THEN right(digits, 10) END AS phone_number,
       CASE WHEN name IS NULL OR trim(name) = '' THEN 'Customer' ELSE name END AS customer_name,
       coalesce(nullif(d.details, ''), '-') AS order_details,
       CASE WHEN length(digits) < 10 THEN 'invalid_phone' END AS reject_reason
FROM m LEFT JOIN d USING (order_id)
"""

# The import with the sync look-back window on: synced orders outside their page's window are skipped.
SYNC_WITH_LOOKBACK = IMPORT_ORDER_FEED.replace(
    "FROM env e, unnest(CAST(coalesce(json_extract(e.body, '$.orders'), '[]') AS JSON[])) WITH ORDINALITY AS u(o, i))",
    """FROM env e, unnest(CAST(coalesce(json_extract(e.body, '$.orders'), '[]') AS JSON[])) WITH ORDINALITY AS u(o, i)
       WHERE e.origin <> 'sync'
          OR (coalesce(TRY_CAST(json_extract(u.o, '$.confirmed') AS BOOLEAN), false)
              AND coalesce(TRY_CAST(json_extract(u.o, '$.date_confirmed') AS BIGINT), 0) <> 0
              AND to_timestamp(TRY_CAST(json_extract(u.o, '$.date_confirmed') AS BIGINT)) >= e.window_from))""")
