-- Each issuer's periods without a change in state or activity.
WITH moments AS (
    SELECT *, [state_of_incorporation, sic_code, sic_description] AS attributes
    FROM usable_fetches
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY cik, fetched_at)
),
starts AS (
    FROM moments
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY cik ORDER BY fetched_at)
)
SELECT cik, (row_number() OVER w)::INT AS version_no,
       state_of_incorporation, sic_code, sic_description,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY cik ORDER BY fetched_at)
