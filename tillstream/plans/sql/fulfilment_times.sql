WITH reached AS (SELECT order_id, status, epoch_us(min(load_timestamp)) AS micros FROM order_header GROUP BY ALL),
leg AS (
    SELECT order_id, leg, (b.micros - a.micros) / 3.6e9 AS hours
    FROM (VALUES ('to_ship', 'pending', 'shipped'), ('to_deliver', 'shipped', 'delivered')) AS ends(leg, origin, goal)
    JOIN reached a ON a.status = origin JOIN reached b USING (order_id)
    WHERE b.status = goal AND b.micros >= a.micros
)
SELECT country, leg, count(*) AS orders, avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours
FROM leg JOIN addressed_order USING (order_id) GROUP BY country, leg
