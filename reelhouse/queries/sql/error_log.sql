SELECT event_id, run_id, error_message, stack_trace, event_at AS created_at
FROM counted_run_events
WHERE event_type = 'failure' AND error_message <> ''
