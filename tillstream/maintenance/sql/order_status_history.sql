WITH marked AS (
    SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS starts
    FROM (SELECT DISTINCT * FROM order_header WHERE order_id IS NOT NULL)
    WINDOW w AS (PARTITION BY order_id ORDER BY load_timestamp, batch_id)
), period AS (
    SELECT order_id, version, status, min(load_timestamp) AS valid_from, count(*) AS events,
           list_position(['pending', 'processing', 'shipped', 'delivered'], status) AS progress
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY order_id ORDER BY load_timestamp, batch_id)::INT AS version FROM marked)
    GROUP BY order_id, version, status
)
SELECT order_id, version, status, valid_from, lead(valid_from) OVER w AS valid_to, events,
       coalesce(progress < max(progress) OVER w, false) AS is_regression
FROM period WINDOW w AS (PARTITION BY order_id ORDER BY version)
