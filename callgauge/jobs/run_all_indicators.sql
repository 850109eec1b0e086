-- Rows and control total per indicator and day, March to November 2025.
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
), published (indicator, ts_to_date, control) AS (
    SELECT 'valid_calls_daily', ts_to_date,
        count(*) FILTER (regexp_matches(statuscode, '^([25]|408$|422$)'))
    FROM calls
    GROUP BY ts_to_date, serverorgid, clientorgid, endpoint, httpmethod
    UNION ALL
    SELECT 'latency_p95_opendata_approx', ts_to_date_gmt, count(*)
    FROM reports_opendata
    WHERE status != 'PAIRED_INCONSISTENT' AND statuscode NOT IN ('423', '429', '529')
        AND processtimespan > 0 AND isfinite(processtimespan)
    GROUP BY ts_to_date_gmt, organisationid, endpoint, httpmethod
    UNION ALL
    SELECT 'latency_p95_exact_daily', ts_to_date, p95 FROM daily
    UNION ALL
    SELECT 'availability_daily', ts_to_date, count(*) FILTER (good / calls >= 0.95)
    FROM minutes
    GROUP BY ts_to_date, serverorgid, endpoint, httpmethod
    UNION ALL
    SELECT 'volume_by_side', ts_to_date, count(*)
    FROM (SELECT *, unnest([serverorgid, clientorgid]) AS orgid FROM calls WHERE source = 'clients')
    GROUP BY ts_to_date, orgid, endpoint, httpmethod
    UNION ALL
    SELECT 'volume_opendata', ts_to_date_gmt, count(*)
    FROM reports_opendata
    GROUP BY ts_to_date_gmt, organisationid, endpoint, httpmethod
    UNION ALL
    SELECT 'report_rate_daily', ts_to_date_gmt, count(*) FILTER (kind = 'missing')
    FROM entries
    WHERE timely OR weekly OR kind IN ('PAIRED_INCONSISTENT', 'missing')
    GROUP BY ts_to_date_gmt, orgid, counterpart_id, endpoint, httpmethod
    UNION ALL
    SELECT 'overload_rate_daily', ts_to_date, count(*) FILTER (statuscode = '529')
    FROM calls
    WHERE status NOT IN ('PAIRED_INCONSISTENT', 'DISCARDED')
        AND regexp_matches(statuscode, '^([25]|408$|422$)')
    GROUP BY ts_to_date, serverorgid
)
SELECT indicator, ts_to_date, count(*) AS row_count, sum(control)::BIGINT AS control_total
FROM published
WHERE ts_to_date BETWEEN '2025-03-01' AND '2025-11-30'
GROUP BY ALL
