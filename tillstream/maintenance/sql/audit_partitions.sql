SELECT table_name, day AS partition_day, 1::BIGINT AS partitions, count(*) AS row_count,
       0::BIGINT AS lost_partitions, 0::BIGINT AS misfiled_rows
FROM (SELECT table_name, day FROM loaded_row UNION ALL SELECT 'user_customer_bridge', NULL FROM user_customer_bridge)
GROUP BY table_name, day
