, dates AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM generate_series(TIMESTAMP '2025-03-03', TIMESTAMP '2025-08-29', INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5
)
SELECT t.org_id, d.report_date,
       coalesce(v.denial_value_usd, 0)::DECIMAL(18,2) AS denial_value_usd,
       coalesce(v.total_scans_value_usd, 0)::DECIMAL(18,2) AS total_scans_value_usd
FROM tenants t CROSS JOIN dates d
LEFT JOIN day_values v ON v.org_id = t.org_id AND v.report_date = d.report_date
