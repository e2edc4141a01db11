-- Each kept filing with the first arrival of its name key, quarter and exemption.
SELECT ingest_seq,
       min(ingest_seq) OVER (PARTITION BY issuer_name_clean, filing_quarter, federal_exemption)
           AS first_seq,
       ingest_seq <> first_seq AS is_duplicate
FROM standardise_dates
JOIN normalise_names USING (ingest_seq)
JOIN raw_text USING (ingest_seq)
WHERE status = 'kept'
