WITH linked AS (SELECT * FROM pair LEFT JOIN (SELECT *, true AS found FROM activity) USING (user_id)),
main AS (
    SELECT customer_id, platform AS main_platform FROM linked WHERE platform IS NOT NULL GROUP BY customer_id, platform
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, platform) = 1
)
SELECT customer_id, count(DISTINCT user_id) AS users, count(found) AS activities, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (activity_type = 'add_to_cart') AS cart_adds, max(timestamp) AS last_seen, main_platform
FROM linked LEFT JOIN main USING (customer_id) GROUP BY customer_id, main_platform
