WITH span AS (
    SELECT min(timestamp) AS opened, max(timestamp) AS closed FROM user_activity
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY user_id, session_id
), counted AS (SELECT opened, (SELECT count(*) FROM span o WHERE s.opened BETWEEN o.opened AND o.closed) AS open FROM span s)
SELECT opened::DATE AS day, count(*) AS sessions_started, max(open) AS peak_sessions, first(opened ORDER BY open DESC, opened) AS peak_at
FROM counted GROUP BY 1
