"""Reference SQL (DuckDB dialect) for the hand-edit jobs.

A key counts as given when the body holds it with a non-null value; edits
apply in ``received_at``, then ``request_id`` order, each request once.
"""

ORDER_PATCHES = """
WITH r AS (SELECT DISTINCT request_id, received_at, order_id, edited_by, body FROM edit_requests
           WHERE kind = 'order_patch'),
p AS (SELECT r.*,
        json_extract_string(body, '$.priority') AS priority,
        json_extract_string(body, '$.order_status') AS order_status,
        TRY_CAST(json_extract(body, '$.review_confidence') AS BIGINT) AS conf,
        json_extract_string(body, '$.internal_notes') AS internal_notes,
        json_extract_string(body, '$.corner_radius_and_notes') AS corner_radius_and_notes,
        TRY_CAST(json_extract(body, '$.is_round') AS BOOLEAN) AS is_round,
        TRY_CAST(json_extract(body, '$.default_width_in_inches') AS DOUBLE) AS default_width_in_inches
      FROM r),
acc AS (SELECT * FROM p WHERE order_id IN (SELECT order_id FROM mp_orders)
        AND (priority IS NULL OR priority IN ('p1', 'p2', 'p3', 'p4'))
        AND (order_status IS NULL OR order_status IN ('received', 'manufactured', 'cancelled', 'returned'))
        AND (conf IS NULL OR conf BETWEEN 0 AND 100))
"""

APPLY_ORDER_EDITS = ORDER_PATCHES + """
, per AS (SELECT order_id,
    arg_max(priority, (received_at, request_id)) FILTER (WHERE priority IS NOT NULL) AS priority,
    arg_max(order_status, (received_at, request_id)) FILTER (WHERE order_status IS NOT NULL) AS order_status,
    max(received_at) FILTER (WHERE order_status IS NOT NULL) AS status_at,
    arg_max(internal_notes, (received_at, request_id)) FILTER (WHERE internal_notes IS NOT NULL) AS internal_notes,
    arg_max(corner_radius_and_notes, (received_at, request_id))
      FILTER (WHERE corner_radius_and_notes IS NOT NULL) AS corner_radius_and_notes,
    arg_max(is_round, (received_at, request_id)) FILTER (WHERE is_round IS NOT NULL) AS is_round,
    arg_max(default_width_in_inches, (received_at, request_id))
      FILTER (WHERE default_width_in_inches IS NOT NULL) AS default_width_in_inches,
    arg_max(edited_by, (received_at, request_id)) AS updated_by,
    max(received_at) AS updated_at
  FROM acc GROUP BY order_id)
SELECT o.order_id, coalesce(p.priority, o.priority) AS priority, coalesce(p.order_status, o.order_status) AS order_status,
       coalesce(p.status_at, o.order_status_updated_at) AS order_status_updated_at,
       coalesce(p.internal_notes, o.internal_notes) AS internal_notes,
       coalesce(p.corner_radius_and_notes, o.corner_radius_and_notes) AS corner_radius_and_notes,
       coalesce(p.is_round, o.is_round) AS is_round,
       coalesce(p.default_width_in_inches, o.default_width_in_inches) AS default_width_in_inches,
       coalesce(p.updated_by, o.updated_by) AS updated_by, coalesce(p.updated_at, o.updated_at) AS updated_at
FROM mp_orders o LEFT JOIN per p USING (order_id)
"""

APPLY_LINE_EDITS = """
WITH r AS (SELECT DISTINCT request_id, received_at, order_id, line_id, edited_by, body FROM edit_requests
           WHERE kind = 'line_patch'),
p AS (SELECT r.*,
        TRY_CAST(json_extract(body, '$.return_initiated') AS BOOLEAN) AS ri,
        json_extract_string(body, '$.return_initiated_reason') AS reason,
        TRY_CAST(json_extract(body, '$.return_initiated_compromised') AS BOOLEAN) AS rc,
        TRY_CAST(json_extract(body, '$.safety_claimed') AS BOOLEAN) AS sc,
        TRY_CAST(json_extract(body, '$.other_issues') AS BOOLEAN) AS oi,
        TRY_CAST(json_extract(body, '$.customer_width_in_inches') AS DOUBLE) AS cw
      FROM r),
acc AS (SELECT p.* FROM p JOIN mp_lines l ON l.line_id = p.line_id AND l.order_id = p.order_id),
per AS (SELECT line_id,
    arg_max(ri, (received_at, request_id)) FILTER (WHERE ri IS NOT NULL) AS ri,
    max(received_at) FILTER (WHERE ri IS NOT NULL) AS ri_at,
    arg_max(reason, (received_at, request_id)) FILTER (WHERE reason IS NOT NULL) AS reason,
    arg_max(rc, (received_at, request_id)) FILTER (WHERE rc IS NOT NULL) AS rc,
    arg_max(sc, (received_at, request_id)) FILTER (WHERE sc IS NOT NULL) AS sc,
    max(received_at) FILTER (WHERE sc IS NOT NULL) AS sc_at,
    arg_max(oi, (received_at, request_id)) FILTER (WHERE oi IS NOT NULL) AS oi,
    max(received_at) FILTER (WHERE oi IS NOT NULL) AS oi_at,
    arg_max(cw, (received_at, request_id)) FILTER (WHERE cw IS NOT NULL) AS cw,
    max(received_at) AS updated_at
  FROM acc GROUP BY line_id)
SELECT l.line_id, coalesce(p.ri, l.return_initiated) AS return_initiated,
       coalesce(p.ri_at, l.return_initiated_updated_at) AS return_initiated_updated_at,
       coalesce(p.reason, l.return_initiated_reason) AS return_initiated_reason,
       coalesce(p.rc, l.return_initiated_compromised) AS return_initiated_compromised,
       coalesce(p.sc, l.safety_claimed) AS safety_claimed,
       coalesce(p.sc_at, l.safety_claimed_updated_at) AS safety_claimed_updated_at,
       coalesce(p.oi, l.other_issues) AS other_issues,
       coalesce(p.oi_at, l.other_issue_updated_at) AS other_issue_updated_at,
       coalesce(p.cw, l.customer_width_in_inches) AS customer_width_in_inches,
       coalesce(p.updated_at, l.updated_at) AS updated_at
FROM mp_lines l LEFT JOIN per p USING (line_id)
"""

APPLY_REVIEW_UPDATES = ORDER_PATCHES + """
, conf AS (SELECT order_id, received_at, request_id, edited_by, conf, NULL::VARCHAR AS status FROM acc
           WHERE conf IS NOT NULL),
rs AS (SELECT DISTINCT request_id, received_at, edited_by, body FROM edit_requests WHERE kind = 'review_status'),
st AS (SELECT DISTINCT trim(u.v) AS order_id, received_at, request_id, edited_by, NULL::BIGINT AS conf,
              json_extract_string(body, '$.status') AS status
       FROM rs, unnest(CAST(json_extract_string(body, '$.order_ids') AS VARCHAR[])) AS u(v)
       WHERE json_extract_string(body, '$.status') IN ('not-requested', 'requested', 'received-review')),
ch AS (SELECT * FROM conf UNION ALL
       SELECT * FROM st WHERE order_id <> '' AND order_id IN (SELECT order_id FROM mp_orders)),
per AS (SELECT order_id,
    arg_max(conf, (received_at, request_id)) FILTER (WHERE conf IS NOT NULL) AS conf,
    bool_or(conf IS NOT NULL) AS conf_given,
    arg_max(status, (received_at, request_id)) FILTER (WHERE status IS NOT NULL) AS status,
    bool_or(status IS NOT NULL) AS status_given,
    arg_max(edited_by, (received_at, request_id)) AS updated_by, max(received_at) AS updated_at
  FROM ch GROUP BY order_id)
SELECT coalesce(ri.order_id, p.order_id) AS order_id,
       CAST(CASE WHEN p.conf_given THEN p.conf ELSE ri.review_confidence END AS INTEGER) AS review_confidence,
       CASE WHEN p.status_given THEN p.status ELSE ri.review_request_status END AS review_request_status,
       CASE WHEN p.order_id IS NOT NULL THEN p.updated_by ELSE ri.updated_by END AS updated_by,
       CASE WHEN p.order_id IS NOT NULL THEN p.updated_at ELSE ri.updated_at END AS updated_at
FROM review_intents ri FULL OUTER JOIN per p USING (order_id)
"""
