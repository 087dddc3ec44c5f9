SELECT org_id, id, order_id, comment_type, comment_text, is_denial_comment FROM live_comments
