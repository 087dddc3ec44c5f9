, comment_activity AS (
  SELECT org_id, c.order_id, count(*) AS comments, max(l.source_timestamp) AS commented_at
  FROM live_comments c JOIN (
    SELECT org_id, id, source_timestamp, row_number() OVER (PARTITION BY org_id, id
      ORDER BY source_timestamp DESC NULLS LAST, change_sequence_number DESC NULLS LAST, uuid DESC NULLS LAST) AS rn
    FROM comment_log) l USING (org_id, id)
  WHERE rn = 1 GROUP BY 1, 2
)
SELECT p.org_id, p.order_id, o.date_of_service, date_diff('day', DATE '2025-09-01', o.date_of_service)::INT AS days_to_service,
       p.auth_status,
       lower(regexp_replace(coalesce(o.assigned_to_name, ''),
             '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('', 'unassigned') AS unassigned,
       coalesce(c.comments, 0) AS comments, greatest(s.source_timestamp, c.commented_at) AS last_activity,
       s.order_id IS NULL AND c.order_id IS NULL AS unworked
FROM priced p JOIN live_orders o USING (org_id, order_id)
LEFT JOIN live_status s USING (org_id, order_id) LEFT JOIN comment_activity c USING (org_id, order_id)
WHERE p.row_type IS NULL AND p.auth_status <> 'cancelled'
