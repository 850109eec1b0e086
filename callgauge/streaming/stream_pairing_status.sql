-- Reports per kind, server and status of their last version once every line has been read.
WITH lines AS (
    SELECT *, if(json_valid(payload), payload, 'null') AS doc FROM report_feed
), latest AS (
    SELECT report_kind, doc ->> 'serverorgid' AS serverorgid, doc ->> 'status' AS status
    FROM lines
    WHERE json_type(doc) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY changed_at DESC, line_id DESC) = 1
)
SELECT *, count(*) AS reports FROM latest GROUP BY ALL
