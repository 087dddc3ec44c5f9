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

, rolling_dates AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM generate_series(TIMESTAMP '2025-08-03', TIMESTAMP '2025-09-01', INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5
),
compared AS (
  SELECT s.org_id, s.report_date, s.cases_added AS s_cases,
         coalesce(f.org_id IS NOT NULL AND CAST(s.cases_added AS DOUBLE) IS NOT DISTINCT FROM CAST(f.cases_added AS DOUBLE) AND CAST(s.unique_cases_added AS DOUBLE) IS NOT DISTINCT FROM CAST(f.unique_cases_added AS DOUBLE) AND CAST(s.allotted_cases_pct AS DOUBLE) IS NOT DISTINCT FROM CAST(f.allotted_cases_pct AS DOUBLE) AND CAST(s.authorized_count AS DOUBLE) IS NOT DISTINCT FROM CAST(f.authorized_count AS DOUBLE) AND CAST(s.nar_count AS DOUBLE) IS NOT DISTINCT FROM CAST(f.nar_count AS DOUBLE) AND CAST(s.auth_pending_count AS DOUBLE) IS NOT DISTINCT FROM CAST(f.auth_pending_count AS DOUBLE) AND CAST(s.denial_count AS DOUBLE) IS NOT DISTINCT FROM CAST(f.denial_count AS DOUBLE) AND CAST(s.first_pass_approval_rate_pct AS DOUBLE) IS NOT DISTINCT FROM CAST(f.first_pass_approval_rate_pct AS DOUBLE) AND coalesce(s.non_allotted_mrns, '') = coalesce(f.non_allotted_mrns, '') AND s.denial_value_usd IS NOT DISTINCT FROM f.denial_value_usd AND s.total_scans_value_usd IS NOT DISTINCT FROM f.total_scans_value_usd, false) AS same
  FROM stored s
  LEFT JOIN published f ON f.org_id = s.org_id AND f.report_date = s.report_date
  WHERE s.report_date IN (SELECT report_date FROM rolling_dates)
),
stored_side AS (
  SELECT org_id, report_date, count(*) AS copies, max(s_cases) AS stored_cases, bool_and(same) AS all_same
  FROM compared GROUP BY org_id, report_date
)
SELECT coalesce(s.org_id, f.org_id) AS org_id, coalesce(s.report_date, f.report_date) AS report_date,
       CASE WHEN f.org_id IS NULL THEN 'kept' WHEN s.org_id IS NULL THEN 'insert'
            WHEN s.all_same THEN 'same' ELSE 'update' END AS action,
       coalesce(s.copies, 0)::BIGINT AS stored_copies,
       s.stored_cases::BIGINT AS stored_cases_added,
       f.cases_added::BIGINT AS fresh_cases_added
FROM stored_side s
FULL JOIN published f ON f.org_id = s.org_id AND f.report_date = s.report_date
