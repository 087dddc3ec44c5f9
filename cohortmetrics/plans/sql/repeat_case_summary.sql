SELECT org_id, case_key, count(*)::BIGINT AS rows, count(DISTINCT order_id)::BIGINT AS orders,
       min(report_date) AS first_date, max(report_date) AS last_date,
       count_if(NOT first_seen)::BIGINT AS repeat_rows
FROM flagged WHERE case_key IS NOT NULL GROUP BY org_id, case_key
