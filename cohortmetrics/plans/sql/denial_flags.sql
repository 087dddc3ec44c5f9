SELECT org_id, order_id, auth_status, has_denial_comment, is_denial FROM order_flags
