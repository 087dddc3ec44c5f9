SELECT order_id, count(*)::BIGINT AS tenant_count, list_sort(list(DISTINCT org_id)) AS org_ids
FROM live_orders GROUP BY order_id HAVING count(*) >= 2
