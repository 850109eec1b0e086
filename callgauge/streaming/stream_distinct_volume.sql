-- Payment calls per day and server, with and without resent copies.
WITH calls AS (
    SELECT * EXCLUDE (arrived_at), count(*) AS copies
    FROM reports_payments
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
    GROUP BY ALL
)
SELECT ts_to_date_gmt AS ts_to_date, serverorgid, sum(copies)::BIGINT AS reported_calls,
    count(*) AS distinct_calls, sum(copies - 1)::BIGINT AS extra_copies
FROM calls
GROUP BY ALL
