SELECT org_id, id, order_id, patient_id FROM live_demo
