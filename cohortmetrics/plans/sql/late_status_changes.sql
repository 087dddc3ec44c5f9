SELECT o.org_id, CAST(timezone('Asia/Kolkata', o.created_at) AS DATE) AS report_date,
       count(*)::BIGINT AS orders, count(s.order_id)::BIGINT AS with_status,
       count_if(coalesce(CAST(timezone('Asia/Kolkata', s.source_timestamp) AS DATE)
                > CAST(timezone('Asia/Kolkata', o.created_at) AS DATE) + 29, false))::BIGINT AS late
FROM live_orders o LEFT JOIN live_status s ON s.org_id = o.org_id AND s.order_id = o.order_id
WHERE o.created_at IS NOT NULL GROUP BY 1, 2
