SELECT org_id, report_date, string_agg(DISTINCT mrn, ', ' ORDER BY mrn) AS non_allotted_mrns,
       count(DISTINCT mrn)::BIGINT AS patients
FROM cohort WHERE unassigned GROUP BY org_id, report_date
