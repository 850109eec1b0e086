-- Share of overload answers per server and band of calls per minute.
WITH reports AS (
    SELECT * FROM reports_clients
    UNION ALL SELECT * FROM reports_payments
    UNION ALL SELECT * FROM reports_security
), minutes AS (
    SELECT serverorgid, date_trunc('minute', ts), count(*) AS calls,
        count(*) FILTER (statuscode = '529') AS refused
    FROM reports
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status NOT IN ('PAIRED_INCONSISTENT', 'DISCARDED')
        AND regexp_matches(statuscode, '^([25]|408$|422$)') AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT serverorgid, 1::BIGINT << floor(log2(calls))::INT AS load_band, count(*) AS total_minutes,
    sum(refused)::BIGINT AS volume_529, sum(calls)::BIGINT AS volume_total,
    sum(refused) / sum(calls) AS percentual_529
FROM minutes
GROUP BY ALL
