-- Monthly calls per endpoint with subtotals per product and source.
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
), labelled AS (
    SELECT date_trunc('month', ts_to_date)::DATE AS month_start, source, product,
        api_endpoints.endpoint, statuscode
    FROM calls LEFT JOIN api_endpoints ON calls.endpoint = api_endpoints.endpoint
)
SELECT month_start,
    (3 - grouping(source) - grouping(product) - grouping(endpoint))::INT AS rollup_level,
    source, product, endpoint, count(*) AS total_requisicoes,
    count(*) FILTER (regexp_matches(statuscode, '^([25]|408$|422$)')) AS requisicoes_validas
FROM labelled
GROUP BY month_start, ROLLUP (source, product, endpoint)
