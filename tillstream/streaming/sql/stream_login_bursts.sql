SELECT ip_address, window_start, count(DISTINCT user_id) AS users, count(*) AS logins, min(timestamp) AS first_login,
       max(timestamp) AS last_login
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(unnest([0, 5])) AS window_start FROM activity_message)
WHERE activity_type = 'login' AND ip_address IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2 HAVING users >= 10
