-- Exact p50, p95 and p99 response time per month and product.
WITH reports AS (
    SELECT * FROM reports_clients
    UNION ALL SELECT * FROM reports_payments
    UNION ALL SELECT * FROM reports_security
), sorted AS (
    SELECT date_trunc('month', ts_to_date_gmt)::DATE AS month_start, product, count(*) AS qtd,
        list_sort(list(processtimespan)) AS times
    FROM reports LEFT JOIN api_endpoints USING (endpoint)
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND statuscode NOT IN ('429', '529')
        AND processtimespan > 0
    GROUP BY ALL
)
SELECT month_start, product, qtd, times[(qtd * 50 + 50) // 100] AS p50,
    times[(qtd * 95 + 50) // 100] AS p95, times[(qtd * 99 + 50) // 100] AS p99
FROM sorted
