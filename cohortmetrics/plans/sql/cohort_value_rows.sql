SELECT org_id, order_id, report_date, row_type, regimen_name, price FROM value_rows
