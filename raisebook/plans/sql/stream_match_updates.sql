-- Updates paired with the deliveries of the thirty days before, and the fields that differ.
SELECT ingest_seq, update_id, accession_number,
       (epoch_us(u.landed_at) - epoch_us(r.landed_at)) // 1000000 AS lag_seconds,
       concat_ws(',',
           if(r.cik IS DISTINCT FROM u.cik, 'cik', NULL),
           if(r.issuer_name IS DISTINCT FROM u.issuer_name, 'issuer_name', NULL),
           if(r.filing_date IS DISTINCT FROM u.filing_date, 'filing_date', NULL),
           if(r.period_of_report IS DISTINCT FROM u.period_of_report, 'period_of_report', NULL),
           if(r.form_type IS DISTINCT FROM u.form_type, 'form_type', NULL),
           if(r.state_of_incorporation IS DISTINCT FROM u.state_of_incorporation,
              'state_of_incorporation', NULL),
           if(r.biz_location IS DISTINCT FROM u.biz_location, 'biz_location', NULL),
           if(r.federal_exemption IS DISTINCT FROM u.federal_exemption, 'federal_exemption', NULL),
           if(r.fund_type IS DISTINCT FROM u.fund_type, 'fund_type', NULL),
           if(r.total_offering_amount IS DISTINCT FROM u.total_offering_amount,
              'total_offering_amount', NULL),
           if(r.amount_sold IS DISTINCT FROM u.amount_sold, 'amount_sold', NULL),
           if(r.num_investors IS DISTINCT FROM u.num_investors, 'num_investors', NULL),
           if(r.is_pooled_investment_fund IS DISTINCT FROM u.is_pooled_investment_fund,
              'is_pooled_investment_fund', NULL)
       ) AS changed_fields
FROM raw_text r JOIN update_text u USING (accession_number)
WHERE u.landed_at BETWEEN r.landed_at AND r.landed_at + INTERVAL 720 HOURS
