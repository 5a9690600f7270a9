-- Measurements of the three known priorities, tagged by stream.
SELECT id, data, priority, event_time, priority AS stream FROM measures WHERE priority IN ('LOW', 'NORMAL', 'HIGH')
