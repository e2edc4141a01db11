-- The notices that current profiles list, against the clean filings.
WITH lists AS (
    SELECT p.cik,
           (document -> '$.filings.recent.accessionNumber')::VARCHAR[] AS numbers,
           (document -> '$.filings.recent.form')::VARCHAR[] AS forms,
           (document -> '$.filings.recent.filingDate')::VARCHAR[] AS dates
    FROM scan_issuer_profiles p JOIN usable_fetches USING (fetch_id)
),
entries AS (
    FROM (SELECT cik, unnest(numbers) AS accession_number, unnest(forms) AS listed_form,
                 unnest(dates) AS listed_date, unnest(range(len(numbers))) AS place
          FROM lists)
    WHERE listed_form IN ('D', 'D/A') AND accession_number <> ''
    QUALIFY place = min(place) OVER (PARTITION BY cik, accession_number)
),
held AS (SELECT * EXCLUDE cik FROM clean_filings JOIN issuer_ids USING (ingest_seq))
SELECT cik, accession_number, listed_form, listed_date,
       count(ingest_seq) AS held_rows,
       CASE WHEN held_rows = 0 THEN 'missing'
            WHEN bool_or(issuer_id = cik AND form_type = listed_form
                         AND filing_date::VARCHAR = listed_date) THEN 'matched'
            ELSE 'differs' END AS status
FROM entries LEFT JOIN held USING (accession_number)
GROUP BY cik, accession_number, listed_form, listed_date
