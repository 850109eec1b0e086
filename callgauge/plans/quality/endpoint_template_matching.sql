-- The best fitting template of every reported path, by comparing segment with segment.
WITH reports AS (
    SELECT endpoint FROM reports_clients
    UNION ALL SELECT endpoint FROM reports_payments
    UNION ALL SELECT endpoint FROM reports_security
    UNION ALL SELECT endpoint FROM reports_opendata
), paths AS (
    SELECT endpoint, count(*) AS reports, split(translate(
        rtrim(trim(split_part(endpoint, '?', 1), ' '), '/'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '/') AS given
    FROM reports
    WHERE endpoint IS NOT NULL
    GROUP BY endpoint
), templates AS (
    SELECT endpoint AS template, product, split(translate(
        endpoint, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '/') AS wanted
    FROM api_endpoints
), best AS (
    SELECT endpoint, template, product
    FROM paths JOIN templates ON len(given) = len(wanted)
    WHERE list_bool_and([
        if(pair[2] LIKE '{%}', pair[1] != '', pair[1] = pair[2]) FOR pair IN list_zip(given, wanted)
    ])
    QUALIFY row_number() OVER (
        PARTITION BY endpoint ORDER BY len([part FOR part IN wanted IF part LIKE '{%}']), template
    ) = 1
)
SELECT endpoint, reports, template, product
FROM paths LEFT JOIN best USING (endpoint)
