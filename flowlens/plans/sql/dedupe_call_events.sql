-- One copy per key, the one logged first; events without id all kept.
WITH k AS (
  SELECT *, coalesce(signaling_event.event_type = 'call_state', false) AS is_state FROM call_events WHERE event_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY is_state, event_id, CASE WHEN is_state THEN event_time END
                               ORDER BY logged_event_time IS NULL, logged_event_time, event_time NULLS FIRST, route_id NULLS FIRST, event_type NULLS FIRST,
                                        signaling_event NULLS FIRST, event_dimensions NULLS FIRST) AS rn FROM k
)
SELECT event_time, logged_event_time, event_id, route_id, event_type, signaling_event, event_dimensions FROM ranked WHERE rn = 1
UNION ALL
SELECT event_time, logged_event_time, event_id, route_id, event_type, signaling_event, event_dimensions FROM call_events WHERE event_id IS NULL
