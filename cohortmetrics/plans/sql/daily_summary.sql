, dates AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM generate_series(TIMESTAMP '2025-03-03', TIMESTAMP '2025-08-29', INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5
)
SELECT t.org_id, d.report_date,
       coalesce(m.cases_added, 0)::BIGINT AS cases_added,
       coalesce(m.unique_cases_added, 0)::BIGINT AS unique_cases_added,
       m.allotted_cases_pct, m.non_allotted_mrns,
       coalesce(m.authorized_count, 0)::BIGINT AS authorized_count,
       coalesce(m.nar_count, 0)::BIGINT AS nar_count,
       coalesce(m.auth_pending_count, 0)::BIGINT AS auth_pending_count,
       coalesce(m.denial_count, 0)::BIGINT AS denial_count,
       m.first_pass_approval_rate_pct
FROM tenants t CROSS JOIN dates d
LEFT JOIN day_measures m ON m.org_id = t.org_id AND m.report_date = d.report_date
