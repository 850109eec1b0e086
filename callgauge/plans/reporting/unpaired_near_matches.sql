-- Unpaired reports by the status of the nearest leftover report of the other side.
WITH reports AS (
    SELECT 'clients' AS source, * FROM reports_clients
    UNION ALL SELECT 'payments' AS source, * FROM reports_payments
), leftovers AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id
    FROM reports
    WHERE role IN ('CLIENT', 'SERVER') AND status IN ('UNPAIRED', 'DISCARDED')
), nearest AS (
    SELECT own.id,
        first(other.status ORDER BY abs(epoch_us(own.ts) - epoch_us(other.ts)), other.status)
            AS found
    FROM leftovers own
    JOIN leftovers other USING (source, serverorgid, clientorgid, endpoint, httpmethod)
    WHERE own.role != other.role AND abs(epoch_us(own.ts) - epoch_us(other.ts)) <= 2000000
    GROUP BY own.id
)
SELECT source, ts_to_date_gmt AS ts_to_date, serverorgid, clientorgid, role, count(*) AS unpaired,
    count(*) FILTER (found = 'DISCARDED') AS near_discarded,
    count(*) FILTER (found = 'UNPAIRED') AS near_unpaired,
    count(*) FILTER (found IS NULL) AS no_candidate
FROM leftovers LEFT JOIN nearest USING (id)
WHERE status = 'UNPAIRED'
GROUP BY ALL
