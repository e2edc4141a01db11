-- Kinds of missing values, variety, length and mode of each raw text field.
WITH counted AS (
    SELECT field, content, count(*) AS n,
           CASE WHEN content IS NULL THEN 'null'
                WHEN content IN ('', 'nan', 'NaN', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None',
                                 '<NA>', '#N/A') THEN 'token'
                WHEN regexp_full_match(content, '[\pZ\t-\r\x85]+') THEN 'blank'
                ELSE 'filled' END AS kind
    FROM raw_filings
    UNPIVOT INCLUDE NULLS (content FOR field IN (COLUMNS(* EXCLUDE (ingest_seq, landed_at))))
    GROUP BY field, content
)
SELECT field,
       coalesce(sum(n) FILTER (kind = 'null'), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (kind = 'token'), 0)::BIGINT AS token_count,
       coalesce(sum(n) FILTER (kind = 'blank'), 0)::BIGINT AS blank_count,
       coalesce(sum(n) FILTER (kind = 'filled'), 0)::BIGINT AS filled_count,
       count(*) FILTER (kind = 'filled') AS distinct_count,
       (max(length(content)) FILTER (kind = 'filled'))::INT AS max_length,
       first(content ORDER BY n DESC, content) FILTER (kind = 'filled') AS top_value,
       max(n) FILTER (kind = 'filled') AS top_count
FROM counted
GROUP BY field
