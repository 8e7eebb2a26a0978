SELECT date_trunc('hour', timestamp) AS window_start, platform, count(*) FILTER (NOT is_late) AS events,
       count(DISTINCT user_id) FILTER (NOT is_late) AS users, count(*) FILTER (NOT is_late AND activity_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (is_late) AS late_events
FROM (SELECT *, publish_time > timestamp + INTERVAL 2 HOUR AS is_late FROM activity_message) GROUP BY 1, 2
