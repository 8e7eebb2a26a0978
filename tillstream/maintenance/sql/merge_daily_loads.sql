SELECT table_name, event_day AS partition_day,
       count(DISTINCT publish_time < TIMESTAMPTZ '2025-04-14 00:00:00+00') AS partitions_before,
       1::BIGINT AS partitions_after, count(*) AS row_count
FROM normalized_row JOIN (SELECT delivery, publish_time FROM judged) USING (delivery)
GROUP BY table_name, event_day
