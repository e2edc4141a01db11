-- Each amendment with the latest original of its issuer and exemption.
SELECT a.ingest_seq, a.issuer_id,
       arg_max(o.ingest_seq, (o.filing_date, o.ingest_seq)) AS original_seq,
       (a.filing_date - max(o.filing_date))::INT AS days_since_original
FROM notices a
LEFT JOIN (FROM notices WHERE form_type = 'D') o
       ON o.issuer_id = a.issuer_id
      AND o.federal_exemption IS NOT DISTINCT FROM a.federal_exemption
      AND o.filing_date <= a.filing_date
WHERE a.form_type = 'D/A'
GROUP BY a.ingest_seq, a.issuer_id, a.filing_date
