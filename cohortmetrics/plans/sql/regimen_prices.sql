, names AS (SELECT DISTINCT regimen_name FROM order_log)
SELECT regimen_name, CAST(CASE
      WHEN regexp_matches(regimen_name, '(?i)pet') THEN 5500
      WHEN regexp_matches(regimen_name, '(?i)mri') THEN 3000
      WHEN regexp_matches(regimen_name, '(?i)(^|[^A-Za-z0-9_])ct([^A-Za-z0-9_]|$)|computed tomography') THEN 1000
      WHEN regexp_matches(regimen_name, '(?i)(^|[^A-Za-z0-9_])nm([^A-Za-z0-9_]|$)|nuclear') THEN 2000
      WHEN regexp_matches(regimen_name, '(?i)mammo') THEN 300
      WHEN regexp_matches(regimen_name, '(?i)(^|[^A-Za-z0-9_])us([^A-Za-z0-9_]|$)|ultrasound') THEN 300
      WHEN regexp_matches(regimen_name, '(?i)xray|x-ray') THEN 300
      ELSE 0 END AS DECIMAL(18,2)) AS price
FROM names
