-- The profile fetches with a proper file name and one complete JSON object.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM issuer_profiles
)
SELECT file_name[4:13] AS cik, fetch_id, fetched_at, document,
       nullif(document ->> 'stateOfIncorporation', '') AS state_of_incorporation,
       nullif(document ->> 'sic', '') AS sic_code,
       nullif(document ->> 'sicDescription', '') AS sic_description
FROM documents
WHERE regexp_full_match(file_name, 'CIK\d{10}\.json') AND json_type(document) = 'OBJECT'
