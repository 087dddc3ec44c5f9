SELECT 'daily' AS mode, org_id, DATE '2025-08-29' AS report_date FROM tenants
UNION ALL
SELECT 'rolling', t.org_id, CAST(g.d AS DATE)
FROM tenants t CROSS JOIN generate_series(TIMESTAMP '2025-08-03', TIMESTAMP '2025-09-01', INTERVAL 1 DAY) g(d)
WHERE isodow(g.d) <= 5
UNION ALL
SELECT 'backfill', t.org_id, CAST(g.d AS DATE)
FROM tenants t CROSS JOIN generate_series(TIMESTAMP '2025-03-03', TIMESTAMP '2025-08-31', INTERVAL 1 DAY) g(d)
WHERE isodow(g.d) <= 5
