-- Open-data calls per institution and day under both definitions of the day.
WITH days AS (
    SELECT organisationid AS orgid, unnest([ts_to_date::DATE, ts_to_date_gmt]) AS call_day,
        unnest([true, false]) AS from_timestamp,
        ts_to_date::DATE IS NOT DISTINCT FROM ts_to_date_gmt AS agrees
    FROM reports_opendata
)
SELECT orgid, call_day, count(*) FILTER (from_timestamp) AS by_timestamp,
    count(*) FILTER (NOT from_timestamp) AS by_day_column,
    count(*) FILTER (from_timestamp AND agrees) AS in_both,
    by_timestamp - by_day_column AS difference
FROM days
GROUP BY orgid, call_day
