SELECT org_id, order_id, demo_id, report_date, mrn, regimen_name, date_of_service, auth_status, case_key, unassigned
FROM cohort
