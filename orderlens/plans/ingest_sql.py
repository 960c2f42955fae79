"""Reference SQL (DuckDB dialect) for catalogue, priority, text and direct-order check jobs."""

# The catalogue sheet parsed as load_sku_catalog describes it.
CATALOG = r"""
WITH s AS (
  SELECT row_no, upper(trim(replace(sku, chr(65279), ''))) AS sku, trim(thickness) AS thickness,
    CASE WHEN regexp_full_match(trim(width_in_inches), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(width_in_inches) AS DOUBLE) ELSE 0 END AS wi,
    CASE WHEN regexp_full_match(trim(length_in_inches), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(length_in_inches) AS DOUBLE) ELSE 0 END AS li,
    CASE WHEN regexp_full_match(trim(width_in_mm), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(width_in_mm) AS DOUBLE) ELSE 0 END AS wm,
    CASE WHEN regexp_full_match(trim(length_in_mm), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(length_in_mm) AS DOUBLE) ELSE 0 END AS lm,
    CASE WHEN regexp_full_match(trim(weight_kg), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(weight_kg) AS DOUBLE) ELSE 0 END AS weight_kg,
    lower(trim(is_round)) IN ('yes', 'true', '1') AS is_round,
    coalesce(lower(trim(dimension)), '') AS dim
  FROM sku_sheet),
last AS (SELECT * FROM s WHERE sku <> '' QUALIFY row_number() OVER (PARTITION BY sku ORDER BY row_no DESC) = 1),
p AS (SELECT *,
    wi > 0 AND li > 0 AS has_in,
    contains(dim, 'round') AS rnd_text,
    CASE WHEN regexp_full_match(regexp_extract(dim, '[0-9.]+'), '([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN CAST(regexp_extract(dim, '[0-9.]+') AS DOUBLE) END AS dia,
    len(string_split(dim, 'x')) AS nparts,
    CASE WHEN regexp_full_match(regexp_extract(string_split(dim, 'x')[1], '[0-9.]+'), '([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN CAST(regexp_extract(string_split(dim, 'x')[1], '[0-9.]+') AS DOUBLE) END AS w_text,
    CASE WHEN regexp_full_match(regexp_extract(string_split(dim, 'x')[2], '[0-9.]+'), '([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN CAST(regexp_extract(string_split(dim, 'x')[2], '[0-9.]+') AS DOUBLE) END AS l_text
  FROM last),
q AS (SELECT *, NOT has_in AND rnd_text AND coalesce(dia > 0, false) AS from_round,
             NOT has_in AND NOT rnd_text AND nparts >= 2 AND coalesce(w_text > 0 AND l_text > 0, false) AS from_pair
      FROM p)
SELECT sku, thickness,
  CASE WHEN from_round THEN dia WHEN from_pair THEN w_text ELSE wi END AS width_in_inches,
  CASE WHEN from_round THEN dia WHEN from_pair THEN l_text ELSE li END AS length_in_inches,
  CASE WHEN from_round THEN round(dia * 25.4) WHEN from_pair THEN round(w_text * 25.4)
       WHEN has_in AND wm = 0 THEN round(wi * 25.4) ELSE wm END AS width_in_mm,
  CASE WHEN from_round THEN round(dia * 25.4) WHEN from_pair THEN round(l_text * 25.4)
       WHEN has_in AND lm = 0 THEN round(li * 25.4) ELSE lm END AS length_in_mm,
  weight_kg, is_round OR from_round AS is_round
FROM q
"""

LOAD_SKU_CATALOG = CATALOG

REPRIORITIZE_ORDERS = """
WITH r AS (SELECT DISTINCT lower(trim(priority_key)) AS priority, upper(trim(v)) AS sku
           FROM priority_rules, unnest(sku_values) AS u(v)),
hit AS (SELECT l.order_id, min(r.priority) AS priority FROM mp_lines l JOIN r ON upper(trim(l.sku)) = r.sku
        WHERE NOT coalesce(l.is_discount_line, false) AND r.priority IN ('p1', 'p2', 'p3', 'p4')
          AND trim(l.sku) <> '' GROUP BY l.order_id)
SELECT o.order_id, o.priority AS old_priority, coalesce(h.priority, 'p3') AS priority,
       coalesce(h.priority, 'p3') <> coalesce(lower(trim(o.priority)), '') AS changed
FROM mp_orders o LEFT JOIN hit h USING (order_id)
"""

BACKFILL_ORDER_DIMENSIONS = "WITH cat AS (" + CATALOG + """)
SELECT o.order_id,
  CASE WHEN b THEN c.width_in_inches ELSE o.default_width_in_inches END AS default_width_in_inches,
  CASE WHEN b THEN c.length_in_inches ELSE o.default_length_in_inches END AS default_length_in_inches,
  CASE WHEN b THEN c.width_in_mm ELSE o.default_width_in_mm END AS default_width_in_mm,
  CASE WHEN b THEN c.length_in_mm ELSE o.default_length_in_mm END AS default_length_in_mm,
  CASE WHEN b THEN c.is_round ELSE o.is_round END AS is_round, b AS backfilled
FROM (SELECT o.*, upper(trim(replace(main_sku, chr(65279), ''))) AS k FROM mp_orders o) o
LEFT JOIN cat c ON c.sku = o.k,
LATERAL (SELECT c.sku IS NOT NULL AND (o.default_width_in_inches IS NULL OR o.default_length_in_inches IS NULL
                OR o.default_width_in_mm IS NULL OR o.default_length_in_mm IS NULL) AS b)
"""

PICKUP_ITEMS = "WITH cat AS (" + CATALOG + r"""),
m AS (SELECT page_id, regexp_extract_all(raw_text, '(?i)SKU:\s*([A-Za-z0-9-]+)\s+Quantity:\s*([0-9]+)', 1) AS codes,
             regexp_extract_all(raw_text, '(?i)SKU:\s*([A-Za-z0-9-]+)\s+Quantity:\s*([0-9]+)', 2) AS qtys
      FROM pickup_pages),
it AS (SELECT page_id, CAST(i AS INTEGER) AS pos, upper(codes[i]) AS sku,
              CASE WHEN TRY_CAST(qtys[i] AS BIGINT) IS NULL OR TRY_CAST(qtys[i] AS BIGINT) = 0 THEN 1
                   ELSE TRY_CAST(qtys[i] AS BIGINT) END AS quantity
       FROM m, range(1, len(codes) + 1) AS r(i))
SELECT it.page_id, it.pos, it.sku, it.quantity, c.sku IS NOT NULL AS found,
       CASE WHEN c.sku IS NULL THEN 0.0 ELSE c.weight_kg END AS unit_kg,
       CASE WHEN c.sku IS NULL THEN 0.0 ELSE c.weight_kg END * it.quantity AS total_kg
FROM it LEFT JOIN cat c USING (sku)
"""

PICKUP_SCHEDULE_TOTALS = "WITH items AS (" + PICKUP_ITEMS + r""")
SELECT p.page_id, count(i.pos) FILTER (WHERE i.found) AS matched, count(i.pos) FILTER (WHERE NOT i.found) AS unmatched,
       count(i.pos) AS items, coalesce(sum(i.total_kg), 0.0) AS total_kg,
       len(string_split(regexp_replace(p.raw_text, '^\s+|\s+$', '', 'g'), chr(10))) AS lines
FROM pickup_pages p LEFT JOIN items i USING (page_id) GROUP BY p.page_id, p.raw_text
"""

SHIPMENT_READINESS = """
WITH d AS (SELECT * FROM direct_orders WHERE deleted_at IS NULL),
i AS (SELECT order_id, count(*) AS n,
             bool_or(hsn IS NOT NULL AND trim(hsn) <> '') AS has_hsn,
             sum(coalesce(weight * greatest(coalesce(quantity, 0), 1), 0)) AS w
      FROM direct_items GROUP BY order_id),
x AS (SELECT d.order_id, list_filter([
    CASE WHEN d.pickup_location IS NULL OR trim(d.pickup_location) = '' THEN 'pickup_location' END,
    CASE WHEN d.order_id IS NULL OR trim(d.order_id) = '' THEN 'order_id' END,
    CASE WHEN d.customer_name IS NULL OR trim(d.customer_name) = '' THEN 'name' END,
    CASE WHEN d.address IS NULL OR trim(d.address) = '' THEN 'address' END,
    CASE WHEN d.pincode IS NULL OR trim(d.pincode) = '' THEN 'pincode' END,
    CASE WHEN d.mobile IS NULL OR trim(d.mobile) = '' THEN 'mobile' END,
    CASE WHEN d.city IS NULL OR trim(d.city) = '' THEN 'city' END,
    CASE WHEN d.state IS NULL OR trim(d.state) = '' THEN 'state' END,
    CASE WHEN coalesce(i.n, 0) = 0 THEN 'items' END,
    CASE WHEN NOT coalesce(i.has_hsn, false) THEN 'hsn' END,
    CASE WHEN NOT coalesce(CASE WHEN d.total_weight > 0 THEN d.total_weight ELSE coalesce(i.w, 0) END > 0, false)
         THEN 'weight' END,
    CASE WHEN NOT coalesce(d.length_cm > 0, false) THEN 'length' END,
    CASE WHEN NOT coalesce(d.width_cm > 0, false) THEN 'width' END,
    CASE WHEN NOT coalesce(d.height_cm > 0, false) THEN 'height' END], lambda v: v IS NOT NULL) AS blockers
  FROM d LEFT JOIN i USING (order_id))
SELECT order_id, blockers, len(blockers) = 0 AS ready FROM x
"""

SHIPMENT_MANIFEST = """
WITH ready AS (""" + SHIPMENT_READINESS + """),
i AS (SELECT order_id,
             sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS q,
             sum(coalesce(weight * greatest(coalesce(quantity, 0), 1), 0)) AS w,
             array_to_string(list(trim(item) ORDER BY item_id) FILTER (WHERE item IS NOT NULL AND trim(item) <> ''),
                             ', ') AS names,
             array_to_string(list(trim(hsn) ORDER BY item_id) FILTER (WHERE hsn IS NOT NULL AND trim(hsn) <> ''), ',')
               AS hsn
      FROM direct_items GROUP BY order_id)
SELECT d.order_id, trim(d.customer_name) AS name, trim(d.mobile) AS mobile, trim(d.pincode) AS pincode,
       CASE WHEN d.country IS NULL OR trim(d.country) = '' THEN 'India' ELSE trim(d.country) END AS country,
       CASE WHEN d.cod_amount > 0 THEN 'COD' ELSE 'Pre-paid' END AS payment_mode,
       CASE WHEN d.cod_amount > 0 THEN d.cod_amount ELSE 0.0 END AS cod_amount,
       CAST(greatest(coalesce(i.q, 0), 1) AS BIGINT) AS quantity,
       CASE WHEN d.total_weight > 0 THEN d.total_weight ELSE coalesce(i.w, 0) END AS weight,
       coalesce(nullif(i.names, ''), 'Direct order') AS products_desc, coalesce(i.hsn, '') AS hsn_codes
FROM direct_orders d JOIN ready r USING (order_id) LEFT JOIN i USING (order_id)
WHERE r.ready
"""

ORDER_DETAIL_TEXT = "WITH cat AS (" + CATALOG + """),
l AS (SELECT l.order_id, l.pos, l.line_id, l.sku,
             CASE WHEN l.quantity IS NULL OR l.quantity = 0 THEN 1.0 ELSE l.quantity END AS q,
             c.width_in_inches AS wi, c.length_in_inches AS li, c.thickness AS th
      FROM mp_lines l LEFT JOIN cat c ON c.sku = upper(trim(replace(l.sku, chr(65279), '')))
      WHERE NOT coalesce(l.is_discount_line, false) AND l.sku IS NOT NULL AND l.sku <> ''),
t AS (SELECT order_id, pos, line_id,
        '(Qty:' || CASE WHEN q = floor(q) THEN CAST(CAST(q AS BIGINT) AS VARCHAR) ELSE printf('%.1f', q) END ||
        CASE WHEN wi > 0 AND li > 0 THEN ', ' ||
               CASE WHEN wi = floor(wi) THEN CAST(CAST(wi AS BIGINT) AS VARCHAR) ELSE printf('%.1f', wi) END || ' x ' ||
               CASE WHEN li = floor(li) THEN CAST(CAST(li AS BIGINT) AS VARCHAR) ELSE printf('%.1f', li) END || ' Inch' ||
               CASE WHEN th IS NOT NULL AND th <> '' THEN ', ' || th || ' thick)' ELSE ')' END
             ELSE ', SKU: ' || sku || ')' END AS piece
      FROM l)
SELECT order_id, string_agg(piece, ', ' ORDER BY pos, line_id) AS details FROM t GROUP BY order_id
"""

BOOKINGS = """
WITH r AS (SELECT DISTINCT reply_id, received_at, trim(order_id) AS order_id, http_status, body FROM courier_replies
           WHERE kind = 'booking'),
b AS (SELECT r.*, json_valid(body) AS ok_json,
             CASE WHEN json_valid(body) THEN json_extract(body, '$.packages[0]') END AS pkg,
             CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.success') AS BOOLEAN) END AS success,
             CASE WHEN json_valid(body) THEN json_extract_string(body, '$.error') END AS err
      FROM r),
f AS (SELECT *, http_status >= 400 OR NOT ok_json
                OR (NOT coalesce(success, false) AND pkg IS NULL AND coalesce(trim(err), '') <> '') AS failed
      FROM b)
"""

BOOK_SHIPMENTS = BOOKINGS + """
, ok AS (SELECT * FROM f WHERE NOT failed
         QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, reply_id DESC) = 1)
SELECT d.order_id, nullif(trim(json_extract_string(ok.pkg, '$.waybill')), '') AS awb,
       coalesce(nullif(trim(json_extract_string(ok.pkg, '$.refnum')), ''), ok.order_id) AS courier_order_id,
       coalesce(nullif(trim(json_extract_string(ok.pkg, '$.status')), ''),
                nullif(array_to_string(list_filter(CAST(coalesce(json_extract(ok.pkg, '$.remarks'), '[]') AS VARCHAR[]),
                                                   lambda x: x IS NOT NULL AND trim(x) <> ''), '; '), ''),
                'submitted') AS courier_status,
       CASE WHEN ok.pkg IS NOT NULL THEN ok.received_at END AS manifested_at, 'forwarded' AS order_status
FROM direct_orders d JOIN ok USING (order_id) WHERE d.deleted_at IS NULL
"""

BULK_DISPATCH_REPORT = BOOKINGS + """
, last AS (SELECT * FROM f WHERE order_id IS NOT NULL AND order_id <> ''
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, reply_id DESC) = 1),
ready AS (""" + SHIPMENT_READINESS + """)
SELECT l.order_id,
       CASE WHEN d.order_id IS NULL THEN 'not_found' WHEN NOT coalesce(ready.ready, false) THEN 'not_ready'
            WHEN l.failed THEN 'carrier_error' ELSE 'success' END AS outcome
FROM last l LEFT JOIN (SELECT order_id FROM direct_orders WHERE deleted_at IS NULL) d USING (order_id)
LEFT JOIN ready USING (order_id)
"""

ORDER_SKU_LIST = """
SELECT order_id, string_agg(CASE WHEN quantity > 1 THEN sku || ' (x' ||
         CASE WHEN quantity = floor(quantity) THEN CAST(CAST(quantity AS BIGINT) AS VARCHAR)
              ELSE CAST(quantity AS VARCHAR) END || ')' ELSE sku END, ', ' ORDER BY pos, line_id) AS skus
FROM mp_lines WHERE NOT coalesce(is_discount_line, false) AND sku IS NOT NULL AND sku <> '' GROUP BY order_id
"""

FILL_MAIN_PRODUCT = """
WITH f AS (SELECT order_id, name, sku, price_brutto FROM mp_lines WHERE NOT coalesce(is_discount_line, false)
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos, line_id) = 1)
SELECT o.order_id, CASE WHEN f.order_id IS NULL THEN o.main_product_name ELSE f.name END AS main_product_name,
       CASE WHEN f.order_id IS NULL THEN o.main_sku ELSE f.sku END AS main_sku,
       CASE WHEN f.order_id IS NULL THEN o.main_price_brutto ELSE f.price_brutto END AS main_price_brutto,
       f.order_id IS NOT NULL AS filled
FROM mp_orders o LEFT JOIN f USING (order_id)
"""

# The rule report's codes, in rule order.
DIRECT_ORDER_RULE_REPORT = """
WITH items AS (
  SELECT order_id, list(i ORDER BY item_id) AS its FROM (
    SELECT order_id, item_id, list_filter([
      CASE WHEN quantity < 0 THEN 'quantity' END, CASE WHEN weight < 0 THEN 'weight' END,
      CASE WHEN amount < 0 THEN 'amount' END, CASE WHEN unit_price < 0 THEN 'unit_price' END,
      CASE WHEN tax_rate < 0 THEN 'tax_rate' END,
      CASE WHEN customer_width_in_inches < 0 THEN 'customer_width_in_inches' END,
      CASE WHEN customer_length_in_inches < 0 THEN 'customer_length_in_inches' END,
      CASE WHEN customer_width_in_mm < 0 THEN 'customer_width_in_mm' END,
      CASE WHEN customer_length_in_mm < 0 THEN 'customer_length_in_mm' END], lambda x: x IS NOT NULL) AS i
    FROM direct_items) GROUP BY order_id),
ie AS (SELECT order_id, flatten(list_transform(its, lambda fs, n: list_transform(fs, lambda f: 'item' || n || '.' || f
                                                                                  || ':negative'))) AS errs
       FROM items),
oe AS (SELECT order_id, list_filter([
  CASE WHEN lower(trim(payment_status)) = 'paid-full' AND coalesce(cod_amount, 0) <> 0
       THEN 'cod_amount:zero_if_paid_full' END,
  CASE WHEN lower(trim(payment_status)) = 'paid-advance' AND coalesce(cod_amount, 0) <= 0
       THEN 'cod_amount:positive_if_paid_advance' END,
  CASE WHEN amount < 0 THEN 'amount:negative' END,
  CASE WHEN advance_amount < 0 THEN 'advance_amount:negative' END,
  CASE WHEN cod_amount < 0 THEN 'cod_amount:negative' END,
  CASE WHEN amount IS NOT NULL AND coalesce(advance_amount, 0) > amount
       THEN 'advance_amount:above_amount' END,
  CASE WHEN amount IS NOT NULL AND coalesce(cod_amount, 0) > amount THEN 'cod_amount:above_amount' END,
  CASE WHEN trim(mobile) <> '' AND NOT regexp_full_match(trim(mobile), '[0-9]{10}')
       THEN 'mobile:10_digits' END,
  CASE WHEN trim(alternate_mobile) <> '' AND NOT regexp_full_match(trim(alternate_mobile), '[0-9]{10}')
       THEN 'alternate_mobile:10_digits' END,
  CASE WHEN trim(pincode) <> '' AND NOT regexp_full_match(trim(pincode), '[0-9]{6}')
       THEN 'pincode:6_digits' END,
  CASE WHEN total_weight < 0 THEN 'total_weight:negative' END,
  CASE WHEN length_cm < 0 THEN 'length_cm:negative' END,
  CASE WHEN width_cm < 0 THEN 'width_cm:negative' END,
  CASE WHEN height_cm < 0 THEN 'height_cm:negative' END,
  CASE WHEN trim(order_status) IN ('cancelled', 'on-hold', 'other-issues', 'returned')
        AND (issues IS NULL OR trim(issues) = '')
       THEN 'issues:missing' END],
  lambda x: x IS NOT NULL) AS errs FROM direct_orders)
SELECT oe.order_id, CAST(len(oe.errs) AS INTEGER) AS order_errors,
       CAST(len(coalesce(ie.errs, [])) AS INTEGER) AS item_errors,
       len(oe.errs) + len(coalesce(ie.errs, [])) = 0 AS valid, list_concat(oe.errs, coalesce(ie.errs, [])) AS errors
FROM oe LEFT JOIN ie USING (order_id)
"""


def _alias_value(name: str) -> str:
    """An entry field: the nested ``postal_code`` object's value when it has the key, else the entry's own."""
    own = "NULL" if name == "postal_code" else f"json_extract_string(e, '$.{name}')"
    return (f"CASE WHEN nested IS NOT NULL AND json_exists(nested, '$.{name}') "
            f"THEN json_extract_string(nested, '$.{name}') "
            f"WHEN nested IS NOT NULL AND '{name}' = 'postal_code' THEN NULL ELSE {own} END")


def _text(name: str) -> str:
    v = f"trim({_alias_value(name)})"
    return f"nullif(CASE WHEN regexp_full_match({v}, '-?[0-9]+\\.0+') THEN regexp_replace({v}, '\\.0+$', '') ELSE {v} END, '')"


def _flag(name: str) -> str:
    v = f"lower(trim({_alias_value(name)}))"
    return (f"CASE WHEN {v} IN ('y', 'yes', 'true', '1') THEN true WHEN {v} IN ('n', 'no', 'false', '0') THEN false "
            f"WHEN TRY_CAST({v} AS DOUBLE) IS NOT NULL THEN TRY_CAST({v} AS DOUBLE) <> 0 END")


POSTCODE_LOOKUP = f"""
WITH r AS (SELECT DISTINCT reply_id, requested_pincode, http_status, body FROM courier_replies WHERE kind = 'pincode'),
j AS (SELECT reply_id, requested_pincode, http_status, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS b
      FROM r),
l AS (SELECT reply_id, requested_pincode,
        CASE WHEN http_status < 400 THEN coalesce(
          CASE WHEN json_type(b, '$.delivery_codes') = 'ARRAY' AND json_array_length(b, '$.delivery_codes') > 0
               THEN json_extract(b, '$.delivery_codes') END,
          CASE WHEN json_type(b, '$.postal_codes') = 'ARRAY' AND json_array_length(b, '$.postal_codes') > 0
               THEN json_extract(b, '$.postal_codes') END,
          CASE WHEN json_type(b, '$.pin_codes') = 'ARRAY' AND json_array_length(b, '$.pin_codes') > 0
               THEN json_extract(b, '$.pin_codes') END,
          CASE WHEN json_type(b, '$.data') = 'ARRAY' AND json_array_length(b, '$.data') > 0
               THEN json_extract(b, '$.data') END) END AS entries
      FROM j),
e AS (SELECT reply_id, requested_pincode, u.i AS ord, u.e,
             CASE WHEN json_type(u.e, '$.postal_code') = 'OBJECT' THEN json_extract(u.e, '$.postal_code') END AS nested
      FROM l, unnest(CAST(coalesce(entries, '[]') AS JSON[])) WITH ORDINALITY AS u(e, i)),
f AS (SELECT reply_id, requested_pincode, ord,
        coalesce({_text('pin')}, {_text('pincode')}, {_text('postal_code')}, {_text('postcode')}) AS pincode,
        coalesce({_text('city')}, {_text('city_name')}, {_text('taluk')}, {_text('location')}) AS city,
        coalesce({_text('district')}, {_text('district_name')}) AS district,
        coalesce({_text('state')}, {_text('state_name')}) AS state,
        coalesce({_text('state_code')}, {_text('st')}) AS state_code,
        coalesce({_text('country')}, {_text('country_name')}) AS country,
        coalesce({_flag('cod')}, {_flag('cash')}, {_flag('cash_on_delivery')}, false) AS cod,
        coalesce({_flag('prepaid')}, {_flag('pre_paid')}, false) AS prepaid
      FROM e),
k AS (SELECT * FROM f WHERE pincode IS NOT NULL OR city IS NOT NULL OR state IS NOT NULL OR district IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY reply_id ORDER BY ord) = 1)
SELECT r.reply_id, k.reply_id IS NOT NULL AS found,
       CASE WHEN k.reply_id IS NOT NULL THEN coalesce(k.pincode, r.requested_pincode) END AS pincode,
       k.city, k.district,
       CASE WHEN k.reply_id IS NOT NULL THEN coalesce(k.state, s.state_name) END AS state,
       CASE WHEN k.reply_id IS NOT NULL THEN coalesce(k.country, 'India') END AS country, k.cod, k.prepaid
FROM (SELECT DISTINCT reply_id, requested_pincode FROM r) r LEFT JOIN k USING (reply_id)
LEFT JOIN state_followups s ON upper(trim(s.state_code)) = upper(k.state_code)
"""

CONTACT_SHEET = "WITH details AS (" + ORDER_DETAIL_TEXT + "), skus AS (" + ORDER_SKU_LIST + """),
o AS (SELECT *, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS digits,
             coalesce(date_confirmed, date_add) AS t FROM mp_orders),
kept AS (SELECT * FROM o WHERE digits = ''
         UNION ALL
         SELECT * FROM o WHERE digits <> '' QUALIFY row_number() OVER (PARTITION BY digits ORDER BY t, order_id) = 1)
SELECT k.order_id, coalesce(trim(k.delivery_fullname), '') AS name,
       CASE WHEN length(digits) >= 12 THEN substr(digits, 1, 2)
            WHEN length(digits) = 11 AND starts_with(digits, '1') THEN substr(digits, 1, 1) ELSE '' END AS country_code,
       CASE WHEN length(digits) >= 12 THEN substr(digits, 3)
            WHEN length(digits) = 11 AND starts_with(digits, '1') THEN substr(digits, 2) ELSE digits END AS phone,
       concat_ws(', ', nullif(trim(k.delivery_fullname), ''), nullif(trim(k.delivery_address), ''),
                 nullif(trim(k.delivery_city), ''), nullif(trim(k.delivery_state), ''),
                 nullif(trim(k.delivery_postcode), ''), nullif(trim(k.delivery_country), '')) AS address,
       coalesce(d.details, '') AS details, coalesce(s.skus, '') AS skus
FROM kept k LEFT JOIN details d USING (order_id) LEFT JOIN skus s USING (order_id)
"""

NEW_CONTACTS = "WITH details AS (" + ORDER_DETAIL_TEXT + "), skus AS (" + ORDER_SKU_LIST + """),
o AS (SELECT *, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS digits,
             coalesce(date_confirmed, date_add) AS t FROM mp_orders),
known AS (SELECT DISTINCT digits FROM o WHERE t < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND digits <> ''),
after AS (SELECT * FROM o WHERE t >= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
kept AS (SELECT * FROM after WHERE digits = ''
         UNION ALL
         SELECT * FROM after WHERE digits <> '' AND digits NOT IN (SELECT digits FROM known)
         QUALIFY row_number() OVER (PARTITION BY digits ORDER BY t, order_id) = 1)
SELECT k.order_id, coalesce(trim(k.delivery_fullname), '') AS name,
       CASE WHEN length(digits) >= 12 THEN substr(digits, 1, 2)
            WHEN length(digits) = 11 AND starts_with(digits, '1') THEN substr(digits, 1, 1) ELSE '' END AS country_code,
       CASE WHEN length(digits) >= 12 THEN substr(digits, 3)
            WHEN length(digits) = 11 AND starts_with(digits, '1') THEN substr(digits, 2) ELSE digits END AS phone,
       concat_ws(', ', nullif(trim(k.delivery_fullname), ''), nullif(trim(k.delivery_address), ''),
                 nullif(trim(k.delivery_city), ''), nullif(trim(k.delivery_state), ''),
                 nullif(trim(k.delivery_postcode), ''), nullif(trim(k.delivery_country), '')) AS address,
       coalesce(d.details, '') AS details, coalesce(s.skus, '') AS skus
FROM kept k LEFT JOIN details d USING (order_id) LEFT JOIN skus s USING (order_id)
"""
