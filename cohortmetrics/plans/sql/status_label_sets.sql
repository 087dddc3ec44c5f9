, versions AS (SELECT master_auth_status, count(*)::BIGINT AS versions FROM status_log GROUP BY master_auth_status),
live AS (SELECT master_auth_status, count(*)::BIGINT AS live_orders FROM live_status GROUP BY master_auth_status),
norm AS (
  SELECT v.master_auth_status, v.versions, coalesce(l.live_orders, 0)::BIGINT AS live_orders,
         lower(regexp_replace(coalesce(v.master_auth_status, ''),
               '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS normalized
  FROM versions v LEFT JOIN live l ON l.master_auth_status IS NOT DISTINCT FROM v.master_auth_status
)
SELECT master_auth_status, normalized,
       CASE WHEN normalized = 'approved' THEN 'authorized' WHEN normalized = 'no_auth_required' THEN 'nar'
            WHEN normalized = 'pending' THEN 'pending' WHEN normalized IN ('denied', 'rejected') THEN 'denied' END AS label_set,
       versions, live_orders
FROM norm
