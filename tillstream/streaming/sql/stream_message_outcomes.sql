SELECT date_trunc('hour', publish_time) AS hour_start, event_type, outcome, count(*) AS deliveries,
       count(DISTINCT message_id) AS messages, sum(octet_length(payload))::BIGINT AS payload_bytes
FROM judged GROUP BY 1, 2, 3
