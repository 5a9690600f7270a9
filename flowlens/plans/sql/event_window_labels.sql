-- 5-minute reporting windows restarting each hour.
SELECT event_id, event_time,
       CAST(floor(event_time / 3600000) * 3600000 + floor((event_time - floor(event_time / 3600000) * 3600000) / 60000 / 5) * 300000 AS BIGINT) AS window_start,
       CAST(floor(event_time / 3600000) * 3600000 + floor((event_time - floor(event_time / 3600000) * 3600000) / 60000 / 5) * 300000 + 300000 AS BIGINT) AS window_end,
       '5m' AS window_interval
FROM call_events WHERE event_time IS NOT NULL
