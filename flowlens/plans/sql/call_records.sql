-- One record per call from its state events.
WITH raw AS (
    SELECT event_id, event_time, signaling_event.call_state.state AS state, event_dimensions.country AS country,
           event_dimensions.direction AS direction, event_dimensions.carrier AS carrier, event_dimensions.route AS route
    FROM call_events WHERE signaling_event.event_type = 'call_state'
), states AS (
    SELECT * FROM raw WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND state IS NOT NULL
), firsts AS (
    SELECT * FROM states QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY event_time, country NULLS LAST, direction NULLS LAST, carrier NULLS LAST, route NULLS LAST) = 1
), calls AS (
    SELECT event_id, min(event_time) AS started, max(event_time) AS ended, list(state ORDER BY event_time, state) AS states,
           min(event_time) FILTER (state = 'answered') AS answered
    FROM (SELECT DISTINCT event_id, event_time, state FROM states) GROUP BY event_id
)
SELECT event_id, country, direction, carrier, route, started, ended, states, states[-1] AS outcome,
       answered - started AS ring_ms, ended - answered AS talk_ms
FROM calls JOIN firsts USING (event_id)
