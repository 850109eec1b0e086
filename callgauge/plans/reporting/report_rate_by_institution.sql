-- Report rates per day and institution.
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
SELECT ts_to_date_gmt AS ts_to_date, orgid, count(*) FILTER (timely) AS reported_8h,
    count(*) FILTER (weekly AND kind IN ('PAIRED', 'UNPAIRED')) AS reported_7d,
    count(*) FILTER (kind = 'PAIRED_INCONSISTENT') AS inconsistent_all,
    count(*) FILTER (kind = 'missing') AS missing,
    reported_8h / nullif(reported_8h + missing, 0) AS report_8h,
    reported_7d / nullif(reported_7d + inconsistent_all + missing, 0) AS report_7d
FROM entries
GROUP BY ts_to_date_gmt, orgid
HAVING reported_8h + reported_7d + inconsistent_all + missing > 0
