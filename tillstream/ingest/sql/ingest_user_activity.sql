-- Generated ids and lineage are left out.
SELECT * EXCLUDE (delivery, message_id, publish_time), timestamp::DATE AS event_day FROM activity_event
