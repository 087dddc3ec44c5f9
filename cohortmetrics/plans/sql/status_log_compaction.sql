SELECT order_id, org_id, master_auth_status, source_timestamp, change_sequence_number, uuid, change_type
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY org_id, order_id
    ORDER BY source_timestamp DESC NULLS LAST, change_sequence_number DESC NULLS LAST, uuid DESC NULLS LAST) AS rn
  FROM status_log)
WHERE rn = 1
