-- Reports per indicator, day and the first rule that removes them.
WITH judged AS (
    SELECT *, unnest(['volume', 'availability', 'p95', 'overload']) AS indicator
    FROM reports_clients
)
SELECT indicator, ts_to_date_gmt AS ts_to_date,
    CASE
        WHEN (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED') IS NOT TRUE THEN 'role'
        WHEN indicator = 'volume' THEN 'counted'
        WHEN status IS NULL OR status = 'PAIRED_INCONSISTENT' THEN 'status'
        WHEN indicator = 'overload' AND status = 'DISCARDED' THEN 'status'
        WHEN statuscode IS NULL THEN 'code'
        WHEN indicator = 'p95' AND statuscode IN ('429', '529') THEN 'code'
        WHEN indicator = 'p95' THEN if(processtimespan > 0, 'counted', 'latency')
        ELSE if(regexp_matches(statuscode, '^([25]|408$|422$)'), 'counted', 'code')
    END AS outcome,
    count(*) AS reports
FROM judged
GROUP BY ALL
