SELECT timestamp::DATE AS event_day, warehouse_id, reason, count(*) AS movements,
       coalesce(sum(quantity_change), 0)::BIGINT AS net_change, count(*) FILTER (is_new) AS new_movements,
       bool_or(bool_or(is_new)) OVER (PARTITION BY timestamp::DATE) AS day_refreshed
FROM (SELECT *, false AS is_new FROM movement UNION ALL SELECT *, true FROM new_movement)
GROUP BY timestamp::DATE, warehouse_id, reason
