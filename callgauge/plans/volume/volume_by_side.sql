-- Calls served and made per institution, API and day, September 2025.
WITH sides AS (
    SELECT unnest([serverorgid, clientorgid]) AS orgid, unnest([true, false]) AS serves,
        endpoint, httpmethod, ts_to_date_gmt AS ts_to_date
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND ts_to_date_gmt BETWEEN '2025-09-01' AND '2025-09-30'
)
SELECT orgid, endpoint, httpmethod, ts_to_date, count(*) FILTER (serves) AS volume_as_server,
    count(*) FILTER (NOT serves) AS volume_as_client, count(*) AS volume_total
FROM sides
GROUP BY ALL
