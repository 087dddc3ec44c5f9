SELECT org_id, order_id, source_timestamp, change_sequence_number, uuid, change_type, master_auth_status,
       row_number() OVER (
         PARTITION BY org_id, order_id
         ORDER BY source_timestamp DESC NULLS LAST, change_sequence_number DESC NULLS LAST, uuid DESC NULLS LAST
       )::BIGINT AS version_rank
FROM status_log WHERE org_id IS NOT NULL
