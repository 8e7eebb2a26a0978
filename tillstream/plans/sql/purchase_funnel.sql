WITH visit AS (
    SELECT user_id, min(timestamp)::DATE AS day, min(platform) AS platform,
           min(timestamp) FILTER (activity_type = 'login') AS login_at,
           list(timestamp) FILTER (activity_type = 'view_product') AS views, list(timestamp) FILTER (activity_type = 'add_to_cart') AS adds
    FROM user_activity WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY user_id, session_id
), viewed AS (SELECT *, list_min([t FOR t IN views IF t > login_at]) AS view_at FROM visit),
carted AS (SELECT *, list_min([t FOR t IN adds IF t > view_at]) AS cart_at FROM viewed)
SELECT day, platform, count(*) AS sessions, count(login_at) AS logged_in, count(view_at) AS viewed, count(cart_at) AS carted,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM user_order o WHERE o.user_id = c.user_id AND placed_at BETWEEN cart_at AND cart_at + INTERVAL 60 MINUTE
       )) AS ordered
FROM carted c GROUP BY day, platform
