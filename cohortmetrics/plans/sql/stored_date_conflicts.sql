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
, copies AS (
  SELECT org_id, report_month, report_date, count(*) AS n FROM stored WHERE report_date IS NOT NULL GROUP BY ALL
),
problems AS (
  SELECT s.org_id, s.report_month, s.row_number, s.report_date,
         unnest([CASE WHEN s.report_date IS NULL THEN 'unreadable_date' END,
                 CASE WHEN c.n > 1 THEN 'duplicate_date' END,
                 CASE WHEN s.report_date IS NOT NULL AND strftime(s.report_date, '%Y-%m') || '_summary' <> s.report_month
                      THEN 'wrong_month' END,
                 CASE WHEN s.report_date IS NOT NULL AND isodow(s.report_date) >= 6 THEN 'weekend' END]) AS problem
  FROM stored s LEFT JOIN copies c
    ON c.org_id = s.org_id AND c.report_month = s.report_month AND c.report_date = s.report_date
)
SELECT org_id, report_month, row_number, report_date, problem FROM problems WHERE problem IS NOT NULL
