-- Current state of the four change logs and the cohort rows, in DuckDB SQL.
-- Newest version per (org_id, key) by source_timestamp, change_sequence_number,
-- uuid, all descending with NULLs last; live unless it is exactly 'DELETE'.
WITH
live_orders AS (
  SELECT org_id, order_id, patient_id, regimen_name, date_of_service, assigned_to_name, created_at,
         source_timestamp, change_sequence_number, uuid, change_type
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY org_id, order_id
      ORDER BY source_timestamp DESC NULLS LAST, change_sequence_number DESC NULLS LAST, uuid DESC NULLS LAST) AS rn
    FROM order_log WHERE org_id IS NOT NULL)
  WHERE rn = 1 AND change_type IS DISTINCT FROM 'DELETE'
),
live_status AS (
  SELECT org_id, order_id, master_auth_status,
         lower(regexp_replace(coalesce(master_auth_status, ''),
               '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS auth_status,
         source_timestamp
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY org_id, order_id
      ORDER BY source_timestamp DESC NULLS LAST, change_sequence_number DESC NULLS LAST, uuid DESC NULLS LAST) AS rn
    FROM status_log WHERE org_id IS NOT NULL)
  WHERE rn = 1 AND change_type IS DISTINCT FROM 'DELETE'
),
live_demo AS (
  SELECT org_id, id, order_id, patient_id
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY org_id, id
      ORDER BY source_timestamp DESC NULLS LAST, change_sequence_number DESC NULLS LAST, uuid DESC NULLS LAST) AS rn
    FROM demographics_log WHERE org_id IS NOT NULL)
  WHERE rn = 1 AND change_type IS DISTINCT FROM 'DELETE'
),
live_comments AS (
  SELECT org_id, id, order_id, comment_type, comment_text,
         coalesce(lower(regexp_replace(comment_type,
               '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'denial', false) AS is_denial_comment
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY org_id, id
      ORDER BY source_timestamp DESC NULLS LAST, change_sequence_number DESC NULLS LAST, uuid DESC NULLS LAST) AS rn
    FROM comment_log WHERE org_id IS NOT NULL)
  WHERE rn = 1 AND change_type IS DISTINCT FROM 'DELETE'
),
denial_orders AS (
  SELECT org_id, order_id, count(*)::BIGINT AS denial_comments
  FROM live_comments WHERE is_denial_comment GROUP BY org_id, order_id
),
order_flags AS (
  SELECT o.org_id, o.order_id, o.regimen_name, o.created_at,
         CAST(timezone('Asia/Kolkata', o.created_at) AS DATE) AS report_date,
         coalesce(s.auth_status, '') AS auth_status,
         s.order_id IS NOT NULL AS has_status,
         dn.order_id IS NOT NULL AS has_denial_comment,
         coalesce(s.auth_status, '') IN ('denied', 'rejected') OR dn.order_id IS NOT NULL AS is_denial
  FROM live_orders o
  LEFT JOIN live_status s ON s.org_id = o.org_id AND s.order_id = o.order_id
  LEFT JOIN denial_orders dn ON dn.org_id = o.org_id AND dn.order_id = o.order_id
),
cohort AS (
  SELECT o.org_id, o.order_id, d.id AS demo_id,
         CAST(timezone('Asia/Kolkata', o.created_at) AS DATE) AS report_date,
         coalesce(d.patient_id, o.patient_id) AS mrn,
         o.regimen_name, o.date_of_service,
         coalesce(s.auth_status, '') AS auth_status,
         coalesce(o.regimen_name, '') || '|' || coalesce(d.patient_id, o.patient_id) || '|'
           || coalesce(CAST(o.date_of_service AS VARCHAR), '') AS case_key,
         lower(regexp_replace(coalesce(o.assigned_to_name, ''),
               '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('', 'unassigned') AS unassigned,
         o.assigned_to_name
  FROM live_orders o
  LEFT JOIN live_status s ON s.org_id = o.org_id AND s.order_id = o.order_id
  LEFT JOIN live_demo d ON d.org_id = o.org_id AND d.order_id = o.order_id
  WHERE o.created_at IS NOT NULL
),
flagged AS (
  SELECT c.*,
         NOT (c.case_key IS NOT NULL AND EXISTS (
           SELECT 1 FROM cohort h
           WHERE h.org_id = c.org_id AND h.case_key = c.case_key
             AND h.report_date BETWEEN c.report_date - 30 AND c.report_date - 1)) AS first_seen
  FROM cohort c
),
cohort_marked AS (
  SELECT f.*, f.auth_status IN ('denied', 'rejected') OR dn.order_id IS NOT NULL AS is_denial
  FROM flagged f
  LEFT JOIN denial_orders dn ON dn.org_id = f.org_id AND dn.order_id = f.order_id
),
priced AS (
  SELECT o.*,
    CASE WHEN auth_status = 'approved' THEN 'auth'
         WHEN auth_status = 'no_auth_required' THEN 'nar'
         WHEN auth_status IN ('denied', 'rejected') OR has_denial_comment THEN 'denial' END AS row_type,
    CAST(CASE
      WHEN regexp_matches(trim(regimen_name), '(?i)pet') THEN 5500
      WHEN regexp_matches(trim(regimen_name), '(?i)mri') THEN 3000
      WHEN regexp_matches(trim(regimen_name), '(?i)(^|[^A-Za-z0-9_])ct([^A-Za-z0-9_]|$)|computed tomography') THEN 1000
      WHEN regexp_matches(trim(regimen_name), '(?i)(^|[^A-Za-z0-9_])nm([^A-Za-z0-9_]|$)|nuclear') THEN 2000
      WHEN regexp_matches(trim(regimen_name), '(?i)mammo') THEN 300
      WHEN regexp_matches(trim(regimen_name), '(?i)(^|[^A-Za-z0-9_])us([^A-Za-z0-9_]|$)|ultrasound') THEN 300
      WHEN regexp_matches(trim(regimen_name), '(?i)xray|x-ray') THEN 300
      ELSE 0 END AS DECIMAL(18,2)) AS price
  FROM order_flags o
  WHERE created_at IS NOT NULL
),
value_rows AS (
  SELECT org_id, order_id, report_date, row_type, regimen_name, price FROM priced WHERE row_type IS NOT NULL
),
day_measures AS (
  SELECT org_id, report_date,
         count(*)::BIGINT AS cases_added,
         count_if(first_seen)::BIGINT AS unique_cases_added,
         round(count_if(NOT unassigned)::DOUBLE / nullif(count(*), 0) * 100, 1) AS allotted_cases_pct,
         string_agg(DISTINCT CASE WHEN unassigned THEN mrn END, ', '
                    ORDER BY CASE WHEN unassigned THEN mrn END) AS non_allotted_mrns,
         count_if(auth_status = 'approved')::BIGINT AS authorized_count,
         count_if(auth_status = 'no_auth_required')::BIGINT AS nar_count,
         count_if(auth_status = 'pending')::BIGINT AS auth_pending_count,
         count_if(is_denial)::BIGINT AS denial_count,
         round(count_if(auth_status = 'approved')::DOUBLE
               / nullif(count_if(auth_status = 'approved') + count_if(is_denial), 0) * 100, 1)
           AS first_pass_approval_rate_pct
  FROM cohort_marked GROUP BY org_id, report_date
),
day_values AS (
  SELECT org_id, report_date,
         CAST(coalesce(sum(CASE WHEN row_type = 'denial' THEN price END), 0) AS DECIMAL(18,2)) AS denial_value_usd,
         CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) AS total_scans_value_usd
  FROM value_rows GROUP BY org_id, report_date
),
tenants AS (SELECT DISTINCT org_id FROM order_log WHERE org_id IS NOT NULL)
