-- Clean capital per asset class on a gapless run of quarters, with its growth.
WITH numbered AS (
    SELECT *, filing_year * 4 + quarter(filing_date) - 1 AS q FROM market_rows
),
grid AS (
    SELECT asset_class_group, unnest((SELECT range(min(q), max(q) + 1) FROM numbered)) AS q
    FROM (SELECT DISTINCT asset_class_group FROM numbered)
),
totals AS (
    SELECT asset_class_group, q, coalesce(sum(total_offering_amount), 0) AS capital
    FROM grid LEFT JOIN numbered USING (asset_class_group, q)
    GROUP BY ALL
)
SELECT asset_class_group,
       printf('%04dQ%d', q // 4, q % 4 + 1) AS filing_quarter,
       capital,
       sum(capital) OVER (PARTITION BY asset_class_group ORDER BY q ROWS 3 PRECEDING)
           AS trailing_capital,
       100 * (capital - lag(capital) OVER w) / nullif(lag(capital) OVER w, 0) AS qoq_pct,
       100 * (capital - lag(capital, 4) OVER w) / nullif(lag(capital, 4) OVER w, 0) AS yoy_pct
FROM totals
WINDOW w AS (PARTITION BY asset_class_group ORDER BY q)
