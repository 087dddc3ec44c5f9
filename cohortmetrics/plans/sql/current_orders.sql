SELECT org_id, order_id, patient_id, regimen_name, date_of_service, assigned_to_name, created_at FROM live_orders
