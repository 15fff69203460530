-- Each event once, from its run's first start on, with its place in the run and the start of its attempt.
SELECT *, row_number() OVER w AS place, max(event_at) FILTER (event_type = 'start') OVER w AS attempt_at
FROM (SELECT DISTINCT * FROM run_events WHERE event_type IN ('start', 'success', 'failure'))
WINDOW w AS (PARTITION BY run_id ORDER BY event_at, event_id)
QUALIFY attempt_at IS NOT NULL
