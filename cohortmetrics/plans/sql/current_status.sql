SELECT org_id, order_id, master_auth_status, auth_status FROM live_status
