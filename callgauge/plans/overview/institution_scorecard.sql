-- Five indicators per listed institution and month.
WITH two_sided AS (
    SELECT 'clients' AS source, * FROM reports_clients
    UNION ALL SELECT 'payments' AS source, * FROM reports_payments
    UNION ALL SELECT 'security' AS source, * FROM reports_security
), calls AS (
    SELECT *, ts_to_date_gmt AS ts_to_date
    FROM two_sided
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
    UNION ALL BY NAME
    SELECT 'opendata' AS source, organisationid AS serverorgid, endpoint, httpmethod, status,
        statuscode, ts_to_date::DATE AS ts_to_date, ts_to_date_gmt
    FROM reports_opendata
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
), minutes AS (
    SELECT serverorgid, endpoint, httpmethod, ts_to_date_gmt AS ts_to_date,
        date_trunc('minute', ts) AS minute_start, count(*) AS calls,
        count(*) FILTER (regexp_matches(statuscode, '^(2|422$)')) AS good
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND regexp_matches(statuscode, '^([25]|408$|422$)')
    GROUP BY ALL
), daily AS (
    SELECT ts_to_date_gmt AS ts_to_date, serverorgid, endpoint, httpmethod, count(*) AS qtd,
        list_sort(list(processtimespan))[(count(*) * 95 + 50) // 100] AS p95
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND statuscode NOT IN ('429', '529')
        AND processtimespan > 0
    GROUP BY ALL
), facts AS (
    SELECT unnest([serverorgid, clientorgid]) AS orgid, ts_to_date, 1 AS volume
    FROM calls
    WHERE source = 'clients'
    UNION ALL BY NAME
    SELECT serverorgid AS orgid, ts_to_date, (good / calls >= 0.95)::INT AS up FROM minutes
    UNION ALL BY NAME
    SELECT serverorgid AS orgid, ts_to_date, p95 FROM daily
    UNION ALL BY NAME
    SELECT serverorgid AS orgid, ts_to_date, (statuscode = '529')::INT AS refused
    FROM calls
    WHERE status NOT IN ('PAIRED_INCONSISTENT', 'DISCARDED')
        AND regexp_matches(statuscode, '^([25]|408$|422$)')
    UNION ALL BY NAME
    SELECT orgid, ts_to_date_gmt AS ts_to_date, timely::INT AS reported
    FROM entries
    WHERE timely OR kind = 'missing'
), grid AS (
    SELECT orgid, org_name, unnest((
        SELECT list(DISTINCT date_trunc('month', ts_to_date_gmt)::DATE)
        FROM reports_clients
        WHERE ts_to_date_gmt IS NOT NULL
    )) AS month_start
    FROM institutions
)
SELECT grid.orgid, month_start, org_name, count(volume) AS volume_total, avg(up) AS availability,
    max(p95) AS worst_p95, avg(refused) AS percentual_529, avg(reported) AS report_8h
FROM grid
LEFT JOIN facts ON grid.orgid = facts.orgid AND month_start = date_trunc('month', ts_to_date)
GROUP BY ALL
