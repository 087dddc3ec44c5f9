, published AS (
  SELECT m.org_id, strftime(m.report_date, '%Y-%m') || '_summary' AS report_month, m.report_date,
         m.cases_added, m.unique_cases_added, coalesce(m.allotted_cases_pct, 0.0) AS allotted_cases_pct,
         m.non_allotted_mrns, m.authorized_count, m.nar_count, m.auth_pending_count, m.denial_count,
         coalesce(m.first_pass_approval_rate_pct, 0.0) AS first_pass_approval_rate_pct,
         coalesce(v.denial_value_usd, 0)::DECIMAL(18,2) AS denial_value_usd,
         coalesce(v.total_scans_value_usd, 0)::DECIMAL(18,2) AS total_scans_value_usd
  FROM day_measures m
  LEFT JOIN day_values v ON v.org_id = m.org_id AND v.report_date = m.report_date
  WHERE m.cases_added > 0 AND isodow(m.report_date) <= 5
    AND m.report_date BETWEEN DATE '2025-08-03' AND DATE '2025-09-01'
)
, stored AS (
  WITH cells AS (
  SELECT *, regexp_replace(report_date_text,
              '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS t
  FROM report_rows
)
SELECT org_id, sheet_tab AS report_month, row_number,
       CASE WHEN report_date_number IS NOT NULL THEN
              CASE WHEN report_date_number > 30000 AND report_date_number < 60000
                   THEN DATE '1899-12-30' + CAST(floor(report_date_number) AS INTEGER) END
            WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(t, '%m/%d/%Y') AS DATE)
       END AS report_date,
       cases_added, unique_cases_added, allotted_cases_pct, non_allotted_mrns, authorized_count, nar_count,
       auth_pending_count, denial_count, first_pass_approval_rate_pct,
       CAST(denial_value_usd AS DECIMAL(18,2)) AS denial_value_usd,
       CAST(total_scans_value_usd AS DECIMAL(18,2)) AS total_scans_value_usd,
       last_updated
FROM cells
)

SELECT org_id, report_month, report_date, 'fresh' AS origin, CAST(NULL AS BIGINT) AS row_number,
       cases_added, unique_cases_added, allotted_cases_pct, non_allotted_mrns, authorized_count, nar_count,
       auth_pending_count, denial_count, first_pass_approval_rate_pct, denial_value_usd, total_scans_value_usd
FROM published
UNION ALL
SELECT s.org_id, s.report_month, s.report_date, 'stored', s.row_number,
       s.cases_added, s.unique_cases_added, s.allotted_cases_pct, s.non_allotted_mrns, s.authorized_count,
       s.nar_count, s.auth_pending_count, s.denial_count, s.first_pass_approval_rate_pct,
       s.denial_value_usd, s.total_scans_value_usd
FROM stored s
WHERE NOT EXISTS (
  SELECT 1 FROM published f
  WHERE f.org_id = s.org_id AND f.report_month = s.report_month AND f.report_date = s.report_date)
