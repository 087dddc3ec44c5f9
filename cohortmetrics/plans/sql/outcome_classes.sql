SELECT org_id, order_id, report_date, auth_status, row_type FROM priced
