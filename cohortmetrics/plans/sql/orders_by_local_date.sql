SELECT org_id, CAST(timezone('Asia/Kolkata', created_at) AS DATE) AS report_date, count(*)::BIGINT AS orders,
       isodow(CAST(timezone('Asia/Kolkata', created_at) AS DATE)) >= 6 AS is_weekend
FROM live_orders WHERE created_at IS NOT NULL GROUP BY ALL
