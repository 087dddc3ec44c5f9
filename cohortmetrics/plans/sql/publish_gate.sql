, dates AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-08-31', INTERVAL 1 DAY) t(d)
),
counts AS (SELECT org_id, report_date, count(*) AS n FROM cohort GROUP BY ALL),
g AS (
  SELECT t.org_id, d.report_date, coalesce(c.n, 0)::BIGINT AS cases_added,
         CASE WHEN isodow(d.report_date) >= 6 THEN 'weekend' WHEN coalesce(c.n, 0) = 0 THEN 'no_cases' END AS reason
  FROM tenants t CROSS JOIN dates d
  LEFT JOIN counts c ON c.org_id = t.org_id AND c.report_date = d.report_date
)
SELECT org_id, report_date, cases_added, reason IS NULL AS published, reason FROM g
