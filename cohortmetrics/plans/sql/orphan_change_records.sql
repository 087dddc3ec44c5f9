, children AS (
  SELECT 'status_log' AS log, org_id, order_id FROM live_status
  UNION ALL SELECT 'demographics_log', org_id, order_id FROM live_demo
  UNION ALL SELECT 'comment_log', org_id, order_id FROM live_comments
)
SELECT c.log, c.org_id,
       count_if(o.order_id IS NULL)::BIGINT AS orphan_count, count(*)::BIGINT AS live_count
FROM children c LEFT JOIN live_orders o ON o.org_id = c.org_id AND o.order_id = c.order_id
GROUP BY c.log, c.org_id HAVING count_if(o.order_id IS NULL) > 0
