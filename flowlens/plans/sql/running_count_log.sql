-- Cumulative count per id at each distinct event time.
WITH c AS (SELECT id, event_time, count(*) AS k FROM measures WHERE id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL) SELECT id, event_time, sum(k) OVER (PARTITION BY id ORDER BY event_time) AS n FROM c
