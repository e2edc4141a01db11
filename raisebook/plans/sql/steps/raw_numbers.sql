-- The three numeric fields of each raw filing as doubles; null where the text is no number.
SELECT ingest_seq,
       TRY_CAST(regexp_extract(
           COLUMNS(['total_offering_amount', 'amount_sold', 'num_investors']),
           '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE)
FROM raw_filings
