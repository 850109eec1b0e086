-- Open-data calls per institution, API and local day, March to September 2025.
SELECT organisationid AS orgid, endpoint, httpmethod, ts_to_date_gmt AS ts_to_date,
    count(*) AS volume_as_server, 0::BIGINT AS volume_as_client
FROM reports_opendata
WHERE ts_to_date_gmt BETWEEN '2025-03-01' AND '2025-09-30'
GROUP BY ALL
