-- The ten issuers with the most Clean capital per year and asset class.
WITH issuers AS (
    SELECT filing_year, asset_class_group, issuer_id,
           last(issuer_name ORDER BY filing_date, ingest_seq) AS issuer_name,
           count(*) AS filing_count,
           coalesce(sum(total_offering_amount), 0) AS capital
    FROM market_rows
    WHERE issuer_id IS NOT NULL
    GROUP BY ALL
)
SELECT filing_year, asset_class_group,
       (row_number() OVER (market ORDER BY capital DESC, issuer_id))::INT AS place,
       issuer_id, issuer_name, filing_count, capital,
       capital / nullif(sum(capital) OVER market, 0) AS market_share
FROM issuers
WINDOW market AS (PARTITION BY filing_year, asset_class_group)
QUALIFY place <= 10
