SELECT org_id, order_id, report_date, auth_status,
       CASE WHEN auth_status IN ('denied', 'rejected') AND NOT has_denial_comment THEN 'status'
            WHEN auth_status NOT IN ('denied', 'rejected') AND has_denial_comment THEN 'comment'
            ELSE 'both' END AS reason
FROM order_flags WHERE created_at IS NOT NULL AND is_denial
