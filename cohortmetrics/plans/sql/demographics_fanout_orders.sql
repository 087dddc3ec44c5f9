, multi AS (
  SELECT org_id, order_id, count(*)::BIGINT AS records,
         coalesce(list_sort(list(DISTINCT patient_id) FILTER (WHERE patient_id IS NOT NULL)), []) AS patient_ids
  FROM live_demo GROUP BY org_id, order_id HAVING count(*) >= 2
)
SELECT o.org_id, o.order_id, CAST(timezone('Asia/Kolkata', o.created_at) AS DATE) AS report_date, m.records, m.patient_ids
FROM live_orders o JOIN multi m ON m.org_id = o.org_id AND m.order_id = o.order_id
