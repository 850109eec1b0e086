-- Calls reported within a week, per server and day whose reporting period is over.
SELECT (ts - INTERVAL 3 HOUR)::DATE AS ts_to_date, serverorgid, count(*) AS calls
FROM reports_clients
WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
    AND arrived_at <= ts + INTERVAL 7 DAY
    AND ts_to_date + INTERVAL '8 days 3 hours' <= (SELECT max(arrived_at) FROM reports_clients)
GROUP BY ALL
