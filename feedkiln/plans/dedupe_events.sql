-- The event log with each event id once (copies are identical rows).
SELECT DISTINCT * FROM view_events
