SELECT org_id, report_date, order_id, demo_id, mrn, auth_status, assigned_to_name FROM cohort WHERE unassigned
