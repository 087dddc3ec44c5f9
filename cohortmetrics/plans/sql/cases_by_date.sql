SELECT org_id, report_date, count(*)::BIGINT AS cases_added, count_if(first_seen)::BIGINT AS unique_cases_added,
       count_if(NOT unassigned)::BIGINT AS allotted_cases,
       round(count_if(NOT unassigned)::DOUBLE / count(*) * 100, 1) AS allotted_cases_pct
FROM flagged GROUP BY org_id, report_date
