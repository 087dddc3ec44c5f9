SELECT org_id, order_id, demo_id, report_date, case_key FROM cohort
WHERE report_date BETWEEN DATE '2025-06-02' - 30 AND DATE '2025-06-30'
