-- Distinct HIGH measurements at or above 50.
SELECT id, data, priority, event_time FROM (SELECT DISTINCT * FROM measures) WHERE priority = 'HIGH' AND data >= 50
