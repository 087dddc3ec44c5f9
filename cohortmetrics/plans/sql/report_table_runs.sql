, runs AS (
  SELECT * FROM (VALUES
    (1, 'backfill', DATE '2025-03-03', DATE '2025-04-30'), (2, 'rolling', DATE '2025-04-26', DATE '2025-05-09'),
    (3, 'date', DATE '2025-05-02', DATE '2025-05-02'), (4, 'default', DATE '2025-05-09', DATE '2025-05-09'))
    AS r(place, run, first_day, last_day)
), written AS (
  SELECT m.*, v.denial_value_usd, v.total_scans_value_usd, arg_max(r.run, r.place) OVER w AS last_run, r.run
  FROM day_measures m JOIN runs r ON m.report_date BETWEEN r.first_day AND r.last_day
  LEFT JOIN day_values v ON v.org_id = m.org_id AND v.report_date = m.report_date
  WHERE isodow(m.report_date) < 6 AND (r.run <> 'rolling' OR m.org_id IN ('org_4q7m', 'org_b21x'))
  WINDOW w AS (PARTITION BY m.org_id, m.report_date)
), fresh AS (
  SELECT org_id, strftime(report_date, '%Y-%m') || '_summary' AS report_month, report_date, run,
         NULL::BIGINT AS row_number, cases_added, unique_cases_added,
         coalesce(allotted_cases_pct, 0) AS allotted_cases_pct, non_allotted_mrns, authorized_count, nar_count,
         auth_pending_count, denial_count, coalesce(first_pass_approval_rate_pct, 0) AS first_pass_approval_rate_pct,
         coalesce(denial_value_usd, 0) AS denial_value_usd, coalesce(total_scans_value_usd, 0) AS total_scans_value_usd
  FROM written WHERE run = last_run
), old AS (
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
SELECT * FROM fresh
UNION ALL BY NAME
SELECT org_id, report_month, report_date, NULL AS run, row_number, cases_added, unique_cases_added, allotted_cases_pct,
       non_allotted_mrns, authorized_count, nar_count, auth_pending_count, denial_count, first_pass_approval_rate_pct,
       denial_value_usd, total_scans_value_usd
FROM old o
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.org_id = o.org_id AND f.report_month = o.report_month AND f.report_date = o.report_date)
