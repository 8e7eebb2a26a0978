SELECT message_id, publish_time, outcome AS reason, event_type, fields, payload
FROM judged WHERE outcome NOT IN ('accepted', 'ignored')
