-- One record per duplicate group, with the latest known figures.
SELECT min(ingest_seq) AS first_seq, issuer_name_clean, filing_quarter, federal_exemption,
       count(*) AS filing_count,
       last(issuer_name ORDER BY filing_date, ingest_seq) AS issuer_name,
       max(filing_date) AS last_filing_date,
       last(total_offering_amount ORDER BY filing_date, ingest_seq)
           FILTER (total_offering_amount IS NOT NULL) AS total_offering_amount,
       last(amount_sold ORDER BY filing_date, ingest_seq)
           FILTER (amount_sold IS NOT NULL) AS amount_sold,
       last(num_investors ORDER BY filing_date, ingest_seq)
           FILTER (num_investors > 0) AS num_investors
FROM clean_filings
WHERE issuer_name_clean <> ''
GROUP BY issuer_name_clean, filing_quarter, federal_exemption
