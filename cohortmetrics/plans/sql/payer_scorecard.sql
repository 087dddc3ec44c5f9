, requests AS (
  SELECT p.*, r.procedure_code, r.requirement,
         coalesce(nullif(lower(regexp_replace(r.payer, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), ''),
                  'unknown') AS payer
  FROM priced p LEFT JOIN request_details r ON r.order_id = p.order_id
)
SELECT org_id, payer, count(*) AS orders, count(row_type) AS resolved, count_if(row_type = 'denial')::BIGINT AS denials,
       coalesce(sum((SELECT avg((a.row_type = 'denial')::INT) FROM requests a
                     WHERE a.row_type IS NOT NULL AND a.procedure_code IS NOT DISTINCT FROM q.procedure_code
                       AND a.requirement IS NOT DISTINCT FROM q.requirement)) FILTER (row_type IS NOT NULL), 0.0) AS expected_denials,
       coalesce(sum(price) FILTER (row_type = 'denial'), 0) AS denial_value_usd
FROM requests q GROUP BY org_id, payer
