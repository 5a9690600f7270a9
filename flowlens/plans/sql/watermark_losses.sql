-- Events that watermark delays of 3 s, 60 s and 10 min would lose, per UTC day of logging.
WITH timed AS (
    SELECT event_time, logged_event_time FROM call_events WHERE event_time IS NOT NULL AND logged_event_time IS NOT NULL
), late AS (
    SELECT logged_event_time, greatest(0, coalesce(max(event_time) OVER (
        ORDER BY logged_event_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - event_time, 0)) AS lateness
    FROM timed
)
SELECT DATE '1970-01-01' + CAST(floor(logged_event_time / 86400000) AS INTEGER) AS day, count(*) AS events,
       count(*) FILTER (lateness > 3000) AS lost_3s, count(*) FILTER (lateness > 60000) AS lost_60s,
       count(*) FILTER (lateness > 600000) AS lost_10m, max(lateness) AS max_late_ms
FROM late GROUP BY 1
