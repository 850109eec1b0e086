-- Least-squares line of log response time on log calls per minute, over every call of a server.
WITH points AS (
    SELECT serverorgid, ln(processtimespan) AS y,
        ln(count(*) OVER (PARTITION BY serverorgid, date_trunc('minute', ts))) AS x
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND statuscode NOT IN ('429', '529')
        AND processtimespan > 0 AND ts IS NOT NULL
), fits AS (
    SELECT serverorgid, count(*) AS qtd,
        if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS b,
        if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS a
    FROM points
    GROUP BY serverorgid
)
SELECT serverorgid, qtd, if(abs(b) <= 1e-9, 0, b) AS slope, if(abs(a) <= 1e-9, 0, a) AS intercept
FROM fits
