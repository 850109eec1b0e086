-- Report rates per day, institution, counterpart and API, second half of November 2025.
WITH rated AS (
    SELECT * FROM reports_clients
    UNION ALL SELECT * FROM reports_payments
), entries AS (
    SELECT ts_to_date_gmt, endpoint, httpmethod, status AS kind,
        if(role = 'CLIENT', clientorgid, serverorgid) AS orgid,
        if(role = 'CLIENT', serverorgid, clientorgid) AS counterpart_id,
        coalesce(arrived_at <= ts_to_date_gmt + INTERVAL 35 HOUR, false) AS timely,
        coalesce(arrived_at <= ts + INTERVAL 7 DAY, false) AS weekly
    FROM rated
    WHERE status IN ('PAIRED', 'UNPAIRED', 'PAIRED_INCONSISTENT')
    UNION ALL
    SELECT ts_to_date_gmt, endpoint, httpmethod, 'missing',
        if(role = 'SERVER', clientorgid, serverorgid),
        if(role = 'SERVER', serverorgid, clientorgid), false, false
    FROM rated
    WHERE status = 'UNPAIRED'
)
SELECT ts_to_date_gmt AS ts_to_date, orgid, counterpart_id, endpoint, httpmethod,
    count(*) FILTER (timely AND kind = 'PAIRED') AS paired_8h,
    count(*) FILTER (timely AND kind = 'UNPAIRED') AS unpaired_self_8h,
    count(*) FILTER (timely AND kind = 'PAIRED_INCONSISTENT') AS inconsistent_8h,
    count(*) FILTER (weekly AND kind = 'PAIRED') AS paired_7d,
    count(*) FILTER (weekly AND kind = 'UNPAIRED') AS unpaired_self_7d,
    count(*) FILTER (NOT weekly AND kind IN ('PAIRED', 'UNPAIRED')) AS late_report,
    count(*) FILTER (kind = 'PAIRED_INCONSISTENT') AS inconsistent_all,
    count(*) FILTER (kind = 'missing') AS missing,
    avg(timely::INT) FILTER (timely OR kind = 'missing') AS report_8h,
    avg((kind IN ('PAIRED', 'UNPAIRED'))::INT)
        FILTER (weekly OR kind NOT IN ('PAIRED', 'UNPAIRED')) AS report_7d
FROM entries
WHERE ts_to_date_gmt BETWEEN '2025-11-16' AND '2025-11-30'
GROUP BY ALL
HAVING coalesce(report_8h, report_7d) IS NOT NULL
