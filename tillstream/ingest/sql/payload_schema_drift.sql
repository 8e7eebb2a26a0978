SELECT event_type, path,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END
           AS json_type,
       count(DISTINCT message_id) AS messages, min(publish_time) AS first_seen, max(publish_time) AS last_seen,
       bool_or(kind IS NOT NULL) AS documented
FROM judged JOIN member USING (delivery) LEFT JOIN documented_path USING (event_type, path)
WHERE event_type IS NOT NULL
GROUP BY 1, 2, 3
