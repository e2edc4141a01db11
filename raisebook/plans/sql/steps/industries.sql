-- The industry of each activity description that occurs.
SELECT sic_description,
       CASE WHEN sic_description ILIKE '%Pooled Investment Fund%' THEN 'Private Fund'
            WHEN sic_description ILIKE '%Other Investment Fund%' THEN 'Private Fund'
            WHEN sic_description ILIKE '%Real Estate%' THEN 'Real Estate'
            WHEN sic_description ILIKE '%Technology%' THEN 'Technology'
            WHEN sic_description ILIKE '%Health Care%' THEN 'Healthcare'
            WHEN sic_description ILIKE '%Finance%' THEN 'Financial Services'
            WHEN sic_description ILIKE '%Energy%' THEN 'Energy & Natural Resources'
            WHEN sic_description ILIKE '%Retail%' THEN 'Consumer & Retail'
            WHEN sic_description ILIKE '%Manufacturing%' THEN 'Industrials'
            WHEN sic_description ILIKE '%Construction%' THEN 'Real Estate'
            WHEN sic_description ILIKE '%Agriculture%' THEN 'Agriculture'
            WHEN sic_description ILIKE '%Media%' THEN 'Media & Entertainment'
            WHEN sic_description ILIKE '%Transportation%' THEN 'Infrastructure & Transport'
            WHEN sic_description ILIKE '%Insurance%' THEN 'Financial Services'
            WHEN sic_description ILIKE '%Banking%' THEN 'Financial Services'
            WHEN sic_description ILIKE '%Computers%' THEN 'Technology'
            WHEN sic_description ILIKE '%Commercial%' THEN 'Financial Services'
            ELSE 'Other' END AS industry
FROM (SELECT DISTINCT sic_description FROM usable_fetches WHERE sic_description IS NOT NULL)
