-- Reports expected and missing per month, institution, counterpart and role owed.
WITH reports AS (
    SELECT * FROM reports_clients
    UNION ALL SELECT * FROM reports_payments
), pairs AS (
    SELECT date_trunc('month', ts_to_date_gmt)::DATE AS month_start,
        if(role = 'CLIENT', serverorgid, clientorgid) AS orgid,
        if(role = 'CLIENT', clientorgid, serverorgid) AS counterpart_id,
        if(role = 'CLIENT', 'SERVER', 'CLIENT') AS owed_role,
        count(*) AS expected, count(*) FILTER (status = 'UNPAIRED') AS missing
    FROM reports
    WHERE role IN ('CLIENT', 'SERVER') AND status IN ('PAIRED', 'UNPAIRED', 'PAIRED_INCONSISTENT')
    GROUP BY ALL
    HAVING missing > 0
)
SELECT *, missing / expected AS missing_rate,
    (rank() OVER (PARTITION BY month_start, orgid ORDER BY missing DESC))::INT AS pair_rank
FROM pairs
