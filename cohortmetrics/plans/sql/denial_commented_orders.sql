SELECT o.org_id, o.order_id, CAST(timezone('Asia/Kolkata', o.created_at) AS DATE) AS report_date, d.denial_comments
FROM live_orders o JOIN denial_orders d ON d.org_id = o.org_id AND d.order_id = o.order_id
