SELECT org_id, order_id, auth_status, has_status FROM order_flags
