-- Doubled measurements summed per id and tumbling minute.
SELECT id, to_timestamp(floor(epoch_us(event_time) / 60000000) * 60) AS window_start,
       to_timestamp(floor(epoch_us(event_time) / 60000000) * 60 + 60) AS window_end, sum(data * 2) AS total
FROM measures GROUP BY ALL
