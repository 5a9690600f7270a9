-- Distinct call-state events per state with the state's code.
SELECT signaling_event.call_state.state AS state,
       CASE signaling_event.call_state.state WHEN 'initialized' THEN 0 WHEN 'answered' THEN 1
            WHEN 'completed' THEN 2 WHEN 'failed' THEN 3 END AS code,
       count(*) AS events
FROM (SELECT DISTINCT * FROM call_events) WHERE signaling_event.event_type = 'call_state' GROUP BY ALL
