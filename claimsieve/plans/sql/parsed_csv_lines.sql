-- Each delivered record with its fields as text, and the reason if it is rejected.
WITH split AS (
    SELECT *,
           regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS tokens,
           [nullif(if(token LIKE '"%"', replace(token[2:-2], '""', '"'), token), '')
            FOR token IN tokens] AS fields
    FROM claim_csv_lines
    WHERE raw_line <> '' AND NOT starts_with(raw_line, 'claim_id,')
)
SELECT *,
       CASE WHEN len(fields) <> 11 THEN 'field_count'
            WHEN fields[1] IS NULL THEN 'claim_id'
            WHEN NOT regexp_full_match(fields[5], '[+-]?\d+')
              OR (fields[5] IS NOT NULL AND try_cast(fields[5] AS INTEGER) IS NULL) THEN 'age'
            WHEN NOT regexp_full_match(fields[8], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
                THEN 'claim_amount'
            WHEN fields[9] IS DISTINCT FROM try_cast(fields[9] AS DATE)::VARCHAR THEN 'visit_date'
            WHEN fields[10] IS DISTINCT FROM try_cast(fields[10] AS DATE)::VARCHAR
                THEN 'report_date'
            WHEN lower(fields[11]) NOT IN ('true', 'false') THEN 'is_injected_fraud'
       END AS reason
FROM split
