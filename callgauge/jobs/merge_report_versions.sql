-- The last version of each report, with the status of its first.
WITH lines AS (
    SELECT *, if(json_valid(payload), payload, 'null') AS doc FROM report_feed
)
SELECT report_id, line_id, report_kind, changed_at, doc ->> 'status' AS status,
    doc ->> 'statuscode' AS statuscode,
    first_value(doc ->> 'status') OVER (PARTITION BY report_id ORDER BY changed_at, line_id)
        AS first_status
FROM lines
WHERE json_type(doc) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY changed_at DESC, line_id DESC) = 1
