, per AS (
  SELECT org_id, order_id, count(*)::BIGINT AS versions,
         count(DISTINCT lower(regexp_replace(coalesce(master_auth_status, ''),
               '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')))::BIGINT AS distinct_statuses
  FROM status_log WHERE org_id IS NOT NULL GROUP BY org_id, order_id
)
SELECT CAST(row_number() OVER (ORDER BY versions DESC, org_id, order_id) AS INTEGER) AS rank,
       org_id, order_id, versions, distinct_statuses
FROM per ORDER BY versions DESC, org_id, order_id LIMIT 20
