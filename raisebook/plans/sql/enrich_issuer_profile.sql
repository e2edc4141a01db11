-- Each raw filing with its issuer's current profile.
SELECT ingest_seq, issuer_id,
       p.cik IS NOT NULL AS has_profile,
       coalesce(f.state_of_incorporation, p.state_of_incorporation) AS state_of_incorporation,
       sic_code, sic_description
FROM raw_text f
JOIN issuer_ids USING (ingest_seq)
LEFT JOIN scan_issuer_profiles p ON p.cik = if(f.accession_number IS NULL, NULL, issuer_id)
