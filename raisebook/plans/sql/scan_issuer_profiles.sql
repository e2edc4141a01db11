-- Each issuer's latest usable fetch.
SELECT cik, fetch_id, state_of_incorporation, sic_code, sic_description
FROM usable_fetches
QUALIFY row_number() OVER (PARTITION BY cik ORDER BY fetched_at DESC, fetch_id DESC) = 1
