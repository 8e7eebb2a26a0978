WITH loaded AS (
    SELECT table_name AS event_type, load_timestamp, date_trunc('hour', load_timestamp) AS hour_start
    FROM loaded_row WHERE table_name IN ('order', 'inventory', 'user_activity')
), calendar AS (
    SELECT event_type, count(DISTINCT hour_start::DATE) AS days,
           unnest(generate_series(
               min(hour_start), greatest(max(hour_start), TIMESTAMPTZ '2025-03-30 23:00:00Z'), INTERVAL 1 HOUR)) AS hour_start
    FROM loaded GROUP BY event_type
), silent AS (
    SELECT *, epoch(hour_start) / 3600 - row_number() OVER (PARTITION BY event_type ORDER BY hour_start) AS stretch
    FROM calendar ANTI JOIN loaded USING (event_type, hour_start)
), usual AS (SELECT event_type, hour(load_timestamp) AS hour_of_day, count(*) AS events FROM loaded GROUP BY 1, 2)
SELECT s.event_type, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at, count(*) AS hours,
       coalesce(sum(events), 0) / days AS usual_events, usual_events >= 15 AS is_outage
FROM silent s LEFT JOIN usual u ON u.event_type = s.event_type AND hour_of_day = hour(hour_start)
GROUP BY s.event_type, stretch, days
