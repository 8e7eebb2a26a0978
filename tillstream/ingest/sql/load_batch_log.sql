SELECT sink, count(delivery) AS row_count, (SELECT count(*) FROM judged) AS messages,
       (SELECT count(*) FROM judged WHERE outcome = 'ignored') AS ignored
FROM unnest(['order', 'item', 'shipping_address', 'inventory', 'user_activity', 'archive', 'rejects']) AS sinks(sink)
LEFT JOIN (
    SELECT delivery, unnest([table_name, 'archive']) AS sink FROM normalized_row
    UNION ALL SELECT delivery, 'rejects' FROM judged WHERE outcome NOT IN ('accepted', 'ignored')
) USING (sink)
GROUP BY sink
