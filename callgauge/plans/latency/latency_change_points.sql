-- The best split of each API's daily log medians, found by trying every split in full.
WITH levels AS (
    SELECT {'server': serverorgid, 'endpoint': endpoint, 'method': httpmethod} AS api,
        ts_to_date_gmt AS measured_on,
        ln(list_sort(list(processtimespan))[(count(*) + 1) // 2]) AS level
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND statuscode NOT IN ('429', '529')
        AND processtimespan > 0 AND ts_to_date_gmt IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT cut.api, cut.measured_on AS change_day, other.level,
        other.measured_on < cut.measured_on AS early
    FROM levels cut JOIN levels other ON cut.api IS NOT DISTINCT FROM other.api
), splits AS (
    SELECT api, count(*) AS days_measured, change_day,
        exp(avg(level) FILTER (early)) AS before_ms,
        exp(avg(level) FILTER (NOT early)) AS after_ms,
        var_pop(level) FILTER (early) * count(*) FILTER (early)
            + var_pop(level) FILTER (NOT early) * count(*) FILTER (NOT early) AS squared_error
    FROM sides
    GROUP BY api, change_day
    HAVING count(*) FILTER (early) >= 7 AND count(*) FILTER (NOT early) >= 7
), best AS (
    SELECT * FROM splits QUALIFY squared_error <= min(squared_error) OVER (PARTITION BY api) + 1e-9
)
SELECT api.server AS serverorgid, api.endpoint AS endpoint, api.method AS httpmethod,
    days_measured, change_day, before_ms, after_ms
FROM best
QUALIFY change_day = min(change_day) OVER (PARTITION BY api)
