SELECT org_id, strftime(report_date, '%Y-%m') || '_summary' AS report_month, regimen_name, row_type,
       count(*)::BIGINT AS orders, CAST(sum(price) AS DECIMAL(18,2)) AS value_usd
FROM value_rows GROUP BY ALL
