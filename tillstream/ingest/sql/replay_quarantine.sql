WITH tried AS (
    SELECT delivery, message_id, event_type, bool_or(reason = 'bad_type') AS is_faulty, count(*) FILTER (reason = 'missing_key') AS absent
    FROM judged JOIN fault USING (delivery) WHERE outcome = 'missing_key' GROUP BY ALL
)
SELECT DISTINCT message_id, event_type, CASE WHEN is_faulty THEN 'bad_type' ELSE 'accepted' END AS outcome, absent AS filled_keys,
       CASE WHEN is_faulty THEN 0 WHEN event_type != 'order' THEN 1
            ELSE 2 + (SELECT count(*) FROM item_element e WHERE e.delivery = tried.delivery) END AS rows_loaded
FROM tried
