-- Trimmed names and their matching keys. DuckDB does not expand the sharp s by itself.
WITH worded AS (
    SELECT ingest_seq,
           issuer_name,
           list_filter(
               regexp_extract_all(
                   upper(replace(issuer_name, chr(223), 'SS')), '[\pL\pN_]+|[^\pL\pN_]+'),
               lambda word: word NOT IN (
                   'LLC', 'LP', 'LTD', 'INC', 'CORP', 'FUND', 'PARTNERS', 'CAPITAL', 'GROUP', 'CO')
           ) AS pieces
    FROM raw_text
)
SELECT ingest_seq,
       nullif(regexp_replace(issuer_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')
           AS issuer_name,
       CASE WHEN worded.issuer_name IS NOT NULL THEN trim(regexp_replace(
           regexp_replace(
               coalesce(array_to_string(pieces, ''), ''), '[^A-Z0-9\pZ\t-\r\x85]', '', 'g'),
           '[\pZ\t-\r\x85]+', ' ', 'g'))
       END AS issuer_name_clean
FROM worded
