-- Events per Pacific day and those received more than 24 hours after they happened.
WITH e AS (SELECT DISTINCT event_id, event_ts, received_ts FROM view_events)
SELECT CAST(timezone('America/Los_Angeles', event_ts) AS DATE) AS day,
       CAST(COUNT(*) AS BIGINT) AS n_events,
       CAST(COUNT(*) FILTER (WHERE received_ts > event_ts + INTERVAL 24 HOUR) AS BIGINT) AS n_late,
       (COUNT(*) FILTER (WHERE received_ts > event_ts + INTERVAL 24 HOUR))::DOUBLE / COUNT(*)
         AS late_share
FROM e GROUP BY 1
