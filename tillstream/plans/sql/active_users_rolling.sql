WITH active AS (
    SELECT DISTINCT user_id, timestamp::DATE AS active_on, min(timestamp::DATE) OVER (PARTITION BY user_id) AS first_on
    FROM user_activity WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
), calendar AS (SELECT day::DATE AS day FROM generate_series(DATE '2025-01-06', DATE '2025-03-30', INTERVAL 1 DAY) AS days(day))
SELECT day, count(DISTINCT user_id) FILTER (active_on = day) AS users_1d, count(DISTINCT user_id) FILTER (active_on > day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, count(DISTINCT user_id) FILTER (first_on = day) AS new_users,
       users_1d / nullif(users_28d, 0) AS stickiness
FROM calendar LEFT JOIN active ON active_on BETWEEN day - 27 AND day GROUP BY day
