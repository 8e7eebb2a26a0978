SELECT r.table_name, r.written_at::DATE AS day, count(*) AS objects_in, count(DISTINCT o.path) AS paths_in,
       count(DISTINCT (r.batch_id, r.item_id)) AS records_out,
       count(DISTINCT (r.batch_id, r.item_id)) FILTER ((r.document ->> 'load_timestamp') IS NULL) AS without_load_time
FROM archived_record r JOIN archived_object o
    ON o.is_sound AND o.table_name = r.table_name AND o.batch_id = r.batch_id AND o.item_id IS NOT DISTINCT FROM r.item_id
GROUP BY 1, 2
