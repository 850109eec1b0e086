-- The morning report rate per day, institution and counterpart once every report has been read.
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
SELECT ts_to_date_gmt AS ts_to_date, orgid, counterpart_id, count(*) FILTER (timely) AS reported_8h,
    count(*) FILTER (kind = 'missing') AS missing, avg(timely::INT) AS report_8h
FROM entries
WHERE timely OR kind = 'missing'
GROUP BY ALL
