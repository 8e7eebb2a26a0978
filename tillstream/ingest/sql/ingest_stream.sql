SELECT table_name, event_day, count(*) AS table_rows, count(*) AS archive_rows FROM normalized_row GROUP BY ALL
UNION ALL
SELECT 'rejects', NULL, count(*), 0 FROM judged WHERE outcome NOT IN ('accepted', 'ignored') HAVING count(*) > 0
