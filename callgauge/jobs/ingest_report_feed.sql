-- Every distinct feed line with its outcome and, if accepted, its typed members.
WITH lines AS (
    SELECT DISTINCT line_id, report_id, report_kind,
        if(json_valid(payload), payload, 'null') AS doc
    FROM report_feed
), members AS (
    SELECT line_id, doc ->> 'role' AS role, doc ->> 'status' AS status,
        doc ->> 'serverorgid' AS serverorgid, doc ->> 'clientorgid' AS clientorgid,
        doc ->> 'endpoint' AS endpoint, doc ->> 'httpmethod' AS httpmethod,
        doc ->> 'statuscode' AS statuscode,
        if(
            json_type(doc, 'processtimespan') IN ('BIGINT', 'UBIGINT'),
            try_cast(doc ->> 'processtimespan' AS BIGINT), NULL
        ) AS processtimespan,
        try_strptime(doc ->> 'ts', '%Y-%m-%dT%H:%M:%S.%gZ') AS ts,
        try_strptime(doc ->> 'arrived_at', '%Y-%m-%dT%H:%M:%S.%gZ') AS arrived_at
    FROM lines
), judged AS (
    SELECT line_id, report_id, report_kind,
        CASE
            WHEN json_type(doc) != 'OBJECT' THEN 'malformed'
            WHEN (doc ->> 'processtimespan') IS NOT NULL AND processtimespan IS NULL
                OR (doc ->> 'ts') IS DISTINCT FROM strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ')
                OR (doc ->> 'arrived_at')
                    IS DISTINCT FROM strftime(arrived_at, '%Y-%m-%dT%H:%M:%S.%gZ')
                THEN 'bad_value'
            WHEN role IS NULL OR serverorgid IS NULL OR endpoint IS NULL OR ts IS NULL
                THEN 'incomplete'
            ELSE 'accepted'
        END AS outcome
    FROM lines JOIN members USING (line_id)
)
SELECT judged.*, members.* EXCLUDE (line_id), (ts - INTERVAL 3 HOUR)::DATE AS ts_to_date_gmt
FROM judged LEFT JOIN members ON judged.line_id = members.line_id AND outcome = 'accepted'
