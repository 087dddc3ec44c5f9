, first_decisions AS (
  SELECT org_id, order_id, min(source_timestamp) AS decided_at FROM status_log
  WHERE change_type IS DISTINCT FROM 'DELETE'
    AND lower(regexp_replace(master_auth_status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))
        IN ('approved', 'no_auth_required', 'denied', 'rejected')
  GROUP BY 1, 2
), decisions AS (
  SELECT o.org_id, strftime(timezone('Asia/Kolkata', o.created_at), '%Y-%m') || '_summary' AS report_month,
         coalesce(nullif(lower(regexp_replace(o.assigned_to_name,
           '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), ''), 'unassigned') AS assignee,
         coalesce(s.auth_status IN ('approved', 'no_auth_required', 'denied', 'rejected'), false) AS is_decided,
         CASE WHEN is_decided THEN (epoch_us(f.decided_at) - epoch_us(o.created_at)) / 3600e6 END AS hours
  FROM live_orders o LEFT JOIN live_status s USING (org_id, order_id) LEFT JOIN first_decisions f USING (org_id, order_id)
  WHERE o.created_at IS NOT NULL
), lists AS (
  SELECT org_id, report_month, assignee, count(*) AS orders, count_if(is_decided)::BIGINT AS decided,
         median(hours) AS median_hours, list(hours ORDER BY hours) FILTER (hours IS NOT NULL) AS times
  FROM decisions GROUP BY 1, 2, 3
)
SELECT * EXCLUDE times, times[(9 * len(times) + 9) // 10] AS p90_hours FROM lists
