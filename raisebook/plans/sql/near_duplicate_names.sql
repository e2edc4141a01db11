-- Name keys one or two edits apart, by comparing every two of similar length.
WITH keys AS (
    SELECT issuer_name_clean AS name, count(*) AS filings
    FROM normalise_names WHERE length(issuer_name_clean) >= 10 GROUP BY ALL
),
seekers AS (SELECT *, unnest(range(length(name) - 2, length(name) + 3)) AS sought FROM keys)
SELECT a.name AS key_a, b.name AS key_b, levenshtein(a.name, b.name)::INT AS distance,
       a.filings AS rows_a, b.filings AS rows_b
FROM seekers a JOIN keys b ON a.sought = length(b.name) AND a.name < b.name
WHERE distance <= 2
