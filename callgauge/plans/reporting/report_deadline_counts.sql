-- Reports per source, day, reporter and deadlines met.
WITH reports AS (
    SELECT 'clients' AS source, * FROM reports_clients
    UNION ALL SELECT 'payments' AS source, * FROM reports_payments
    UNION ALL SELECT 'security' AS source, * FROM reports_security
)
SELECT source, ts_to_date_gmt AS ts_to_date, if(role = 'CLIENT', clientorgid, serverorgid) AS orgid,
    coalesce(arrived_at <= ts_to_date_gmt + INTERVAL 35 HOUR, false)::INT AS eight_hour,
    coalesce(arrived_at <= ts + INTERVAL 7 DAY, false)::INT AS seven_days,
    count(*) AS reports, count(*) FILTER (status = 'PAIRED') AS paired_count,
    count(*) FILTER (status = 'UNPAIRED') AS unpaired_self_count,
    count(*) FILTER (status = 'PAIRED_INCONSISTENT') AS inconsisten_count
FROM reports
GROUP BY ALL
