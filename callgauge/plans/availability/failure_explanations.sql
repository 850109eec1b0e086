-- Patterns with 0.5 % of all failures and twice the usual failure rate, from the full cube.
WITH judged AS (
    SELECT serverorgid, clientorgid, endpoint, httpmethod, ts_to_date_gmt AS ts_to_date,
        NOT regexp_matches(statuscode, '^(2|422$)') AS failed
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND regexp_matches(statuscode, '^([25]|408$|422$)')
), patterns AS (
    SELECT serverorgid, clientorgid, endpoint, httpmethod, ts_to_date,
        count(*) AS calls, count(*) FILTER (failed) AS failed_calls,
        bit_count(grouping(serverorgid, clientorgid, endpoint, httpmethod, ts_to_date)) AS free
    FROM judged
    GROUP BY CUBE (serverorgid, clientorgid, endpoint, httpmethod, ts_to_date)
)
SELECT * EXCLUDE (free),
    (failed_calls / calls) / (SELECT count(*) FILTER (failed) / count(*) FROM judged) AS lift
FROM patterns
WHERE free < 5
    AND free = (serverorgid IS NULL)::INT + (clientorgid IS NULL)::INT + (endpoint IS NULL)::INT
        + (httpmethod IS NULL)::INT + (ts_to_date IS NULL)::INT
    AND failed_calls > 0
    AND failed_calls * 200 >= (SELECT count(*) FILTER (failed) FROM judged)
    AND lift >= 2
