WITH closing AS (
    SELECT day::DATE AS day, order_id, status
    FROM generate_series(DATE '2025-01-05', DATE '2025-03-30', INTERVAL 1 DAY) AS calendar(day)
    JOIN order_header ON load_timestamp::DATE <= day::DATE AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, order_id ORDER BY load_timestamp DESC, batch_id DESC) = 1
)
SELECT c.day, c.status, count(*) AS orders, count(*) FILTER (p.day IS NULL OR p.status IS DISTINCT FROM c.status) AS entered
FROM closing c LEFT JOIN closing p ON p.order_id = c.order_id AND p.day = c.day - 1
WHERE c.day >= DATE '2025-01-06' GROUP BY c.day, c.status
