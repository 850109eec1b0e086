-- Runs of days on which others named an institution and it filed nothing.
WITH reports AS (
    SELECT * FROM reports_clients
    UNION ALL SELECT * FROM reports_payments
    UNION ALL SELECT * FROM reports_security
), sides AS (
    SELECT ts_to_date_gmt AS on_day, if(role = 'CLIENT', clientorgid, serverorgid) AS reporter,
        if(role = 'CLIENT', serverorgid, clientorgid) AS orgid
    FROM reports
    WHERE role IN ('CLIENT', 'SERVER') AND ts_to_date_gmt IS NOT NULL
), silent AS (
    SELECT orgid, on_day, count(*) AS calls,
        on_day - (row_number() OVER (PARTITION BY orgid ORDER BY on_day))::INT AS spell
    FROM sides seen
    WHERE orgid IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM sides own WHERE own.reporter = seen.orgid AND own.on_day = seen.on_day
    )
    GROUP BY orgid, on_day
)
SELECT orgid, min(on_day) AS first_day, max(on_day) AS last_day, count(*) AS silent_days,
    sum(calls)::BIGINT AS calls_seen
FROM silent
GROUP BY orgid, spell
