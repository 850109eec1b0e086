-- The minutes in which a server went down or came back up.
WITH minutes AS (
    SELECT serverorgid, date_trunc('minute', ts) AS minute_start,
        if(avg(regexp_matches(statuscode, '^(2|422$)')::INT) >= 0.95, 'up', 'down') AS new_state,
        count(*) AS total_requests
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND regexp_matches(statuscode, '^([25]|408$|422$)')
        AND ts IS NOT NULL AND serverorgid IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM minutes
QUALIFY new_state != lag(new_state, 1, 'up') OVER (PARTITION BY serverorgid ORDER BY minute_start)
