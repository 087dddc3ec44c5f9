, labelled AS (
  SELECT *, lower(regexp_replace(coalesce(master_auth_status, ''),
            '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS label
  FROM status_log WHERE org_id IS NOT NULL AND source_timestamp IS NOT NULL
), denied AS (
  SELECT org_id, order_id, min(source_timestamp) AS denied_at FROM (
    SELECT org_id, order_id, source_timestamp FROM labelled
    WHERE label IN ('denied', 'rejected') AND change_type IS DISTINCT FROM 'DELETE'
    UNION ALL
    SELECT org_id, order_id, source_timestamp FROM comment_log
    WHERE lower(regexp_replace(comment_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'denial'
      AND change_type IS DISTINCT FROM 'DELETE' AND org_id IS NOT NULL AND source_timestamp IS NOT NULL)
  GROUP BY 1, 2
), instants AS (
  SELECT org_id, order_id, source_timestamp, CASE WHEN change_type IS DISTINCT FROM 'DELETE' THEN label END AS label
  FROM labelled
  QUALIFY row_number() OVER (PARTITION BY org_id, order_id, source_timestamp
                             ORDER BY change_sequence_number DESC NULLS LAST, uuid DESC NULLS LAST) = 1
), differing AS (
  SELECT i.org_id, i.order_id, max(i.source_timestamp) AS last_other
  FROM instants i JOIN live_status s USING (org_id, order_id) WHERE i.label IS DISTINCT FROM s.auth_status GROUP BY 1, 2
), began AS (
  SELECT i.org_id, i.order_id, min(i.source_timestamp) AS began_at
  FROM instants i LEFT JOIN differing d USING (org_id, order_id)
  WHERE d.last_other IS NULL OR i.source_timestamp > d.last_other GROUP BY 1, 2
), cases AS (
  SELECT DISTINCT p.org_id, p.order_id, p.created_at, c.case_key, p.auth_status IN ('approved', 'no_auth_required') AS granted
  FROM priced p JOIN cohort c USING (org_id, order_id) WHERE c.case_key IS NOT NULL
), replacements AS (
  SELECT a.org_id, a.order_id, min({'at': b.created_at, 'id': b.order_id}).id AS repeat_id
  FROM cases a JOIN cases b ON b.org_id = a.org_id AND b.case_key = a.case_key AND b.granted AND b.created_at > a.created_at
  GROUP BY 1, 2
), ended AS (
  SELECT p.*, d.denied_at, repeat_id,
         CASE WHEN p.auth_status IN ('approved', 'no_auth_required')
              THEN CASE WHEN b.began_at > d.denied_at THEN 'overturned' ELSE 'disputed' END
              WHEN repeat_id IS NOT NULL THEN 'replaced'
              WHEN p.auth_status IN ('denied', 'rejected', 'cancelled') THEN 'lost' ELSE 'open' END AS outcome
  FROM priced p JOIN denied d USING (org_id, order_id)
  LEFT JOIN began b USING (org_id, order_id) LEFT JOIN replacements r USING (org_id, order_id)
)
SELECT org_id, order_id, denied_at, outcome, CASE WHEN outcome = 'replaced' THEN repeat_id END AS replaced_by, price AS value_usd
FROM ended
