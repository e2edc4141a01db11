-- Each raw filing's industry.
SELECT ingest_seq, coalesce(industry, 'Unclassified') AS industry
FROM enrich_issuer_profile LEFT JOIN industries USING (sic_description)
