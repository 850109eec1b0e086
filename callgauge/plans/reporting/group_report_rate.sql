-- The morning report rate per month and ultimate owner. Walking down from the top skips all loops.
WITH RECURSIVE owners AS (
    SELECT orgid, coalesce(parent_orgid, orgid) AS top_owner
    FROM institutions
    WHERE parent_orgid IS NULL OR parent_orgid NOT IN (SELECT orgid FROM institutions)
    UNION ALL
    SELECT child.orgid, owners.top_owner
    FROM institutions child JOIN owners ON child.parent_orgid = owners.orgid
), rated AS (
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
SELECT date_trunc('month', ts_to_date_gmt)::DATE AS month_start,
    coalesce(top_owner, orgid) AS group_id, count(*) FILTER (timely) AS reported_8h,
    count(*) FILTER (kind = 'missing') AS missing, avg(timely::INT) AS report_8h
FROM entries LEFT JOIN owners USING (orgid)
WHERE timely OR kind = 'missing'
GROUP BY ALL
