SELECT org_id, report_date,
       count_if(auth_status = 'approved' AND is_denial)::BIGINT AS authorized_and_denial,
       count_if(auth_status = 'no_auth_required' AND is_denial)::BIGINT AS nar_and_denial,
       count_if(auth_status = 'pending' AND is_denial)::BIGINT AS pending_and_denial
FROM cohort_marked GROUP BY org_id, report_date
