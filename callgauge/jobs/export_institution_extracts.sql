-- Every unpaired report, addressed to the listed institution that owes the other half.
WITH reports AS (
    SELECT 'clients' AS source, * FROM reports_clients
    UNION ALL SELECT 'payments' AS source, * FROM reports_payments
)
SELECT orgid, org_name, source, if(role = 'CLIENT', clientorgid, serverorgid) AS counterpart_id,
    endpoint, httpmethod, statuscode, ts
FROM reports JOIN institutions ON orgid = if(role = 'CLIENT', serverorgid, clientorgid)
WHERE status = 'UNPAIRED' AND role IN ('CLIENT', 'SERVER')
