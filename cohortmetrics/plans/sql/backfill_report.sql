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
    AND m.report_date BETWEEN DATE '2025-03-03' AND DATE '2025-08-31'
)
SELECT * FROM published
