SELECT org_id, report_date, authorized_count, nar_count, auth_pending_count, denial_count, first_pass_approval_rate_pct
FROM day_measures
