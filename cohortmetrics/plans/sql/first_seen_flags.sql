SELECT org_id, order_id, demo_id, report_date, case_key, first_seen FROM flagged
