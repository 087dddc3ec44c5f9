-- The daily summary as the logs stood at 2025-06-30T18:30:00Z: every log is cut
-- to versions with a known source timestamp at or before that instant.
WITH
order_log AS (SELECT * FROM main.order_log
  WHERE source_timestamp IS NOT NULL AND source_timestamp <= TIMESTAMPTZ '2025-06-30 18:30:00+00'),
status_log AS (SELECT * FROM main.status_log
  WHERE source_timestamp IS NOT NULL AND source_timestamp <= TIMESTAMPTZ '2025-06-30 18:30:00+00'),
demographics_log AS (SELECT * FROM main.demographics_log
  WHERE source_timestamp IS NOT NULL AND source_timestamp <= TIMESTAMPTZ '2025-06-30 18:30:00+00'),
comment_log AS (SELECT * FROM main.comment_log
  WHERE source_timestamp IS NOT NULL AND source_timestamp <= TIMESTAMPTZ '2025-06-30 18:30:00+00')
{current_views}
, all_tenants AS (SELECT DISTINCT org_id FROM main.order_log WHERE org_id IS NOT NULL)
, dates AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM generate_series(TIMESTAMP '2025-03-03', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5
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
FROM all_tenants t CROSS JOIN dates d
LEFT JOIN day_measures m ON m.org_id = t.org_id AND m.report_date = d.report_date
