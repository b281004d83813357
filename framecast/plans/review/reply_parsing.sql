WITH bodies AS (
    SELECT DISTINCT reply_id, forecast_id, forecast_quantity, error_text,
           regexp_extract(reply_text, '(?s)\{.*\}') AS body
    FROM review_replies JOIN issued_forecasts USING (forecast_id)
), objects AS (
    -- DuckDB's parser also accepts trailing commas, NaN and Infinity, which strict JSON does not.
    SELECT *, CASE WHEN error_text IS NULL AND json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
    ) THEN body END AS answer
    FROM bodies
), members AS (
    SELECT reply_id,
           arg_max(m.type, m.id) FILTER (m.key = 'Adjusted_Prediction') AS kind,
           arg_max_null(m.value ->> '$', m.id) FILTER (m.key = 'Adjusted_Prediction') AS written,
           arg_max_null(CASE WHEN m.type = 'VARCHAR' THEN m.value ->> '$' END, m.id) FILTER (m.key = 'Reasoning')
               AS explanation
    FROM objects, json_each(answer) m
    GROUP BY reply_id
), quantities AS (
    SELECT *, regexp_replace(written, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed,
           CASE WHEN kind = 'DOUBLE' THEN try_cast(trunc(try_cast(written AS DOUBLE)) AS BIGINT)
                WHEN regexp_full_match(trimmed, '[+-]?[0-9]+') THEN try_cast(trimmed AS BIGINT) END AS adjusted
    FROM objects LEFT JOIN members USING (reply_id)
)
SELECT reply_id, forecast_id,
       CASE WHEN adjusted IS NOT NULL THEN 'adjusted'
            WHEN answer IS NOT NULL AND kind IS NULL THEN 'kept'
            ELSE 'failed' END AS review_status,
       coalesce(adjusted, forecast_quantity) AS reviewed_quantity,
       CASE WHEN review_status <> 'failed' THEN coalesce(explanation, 'No valid reasoning provided.') END
           AS reasoning
FROM quantities
