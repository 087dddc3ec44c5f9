, rows AS (
  SELECT 'order_log' AS log, org_id, source_timestamp, change_type, order_id AS k FROM order_log
  UNION ALL SELECT 'status_log', org_id, source_timestamp, change_type, order_id FROM status_log
  UNION ALL SELECT 'demographics_log', org_id, source_timestamp, change_type, id FROM demographics_log
  UNION ALL SELECT 'comment_log', org_id, source_timestamp, change_type, id FROM comment_log
)
SELECT log, org_id, CAST(timezone('Asia/Kolkata', source_timestamp) AS DATE) AS day, change_type,
       count(*)::BIGINT AS records, count(DISTINCT k)::BIGINT AS keys
FROM rows GROUP BY ALL
