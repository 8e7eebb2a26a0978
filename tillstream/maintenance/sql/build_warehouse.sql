SELECT table_name, day AS partition_day, count(*) AS row_count, count(DISTINCT cluster_key) AS key_count,
       min(cluster_key) AS min_key, max(cluster_key) AS max_key
FROM (SELECT table_name, day, cluster_key FROM loaded_row UNION ALL SELECT 'user_customer_bridge', NULL, user_id FROM user_customer_bridge)
GROUP BY table_name, day
