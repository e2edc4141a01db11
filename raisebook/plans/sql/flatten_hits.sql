-- Nine filing fields of each hit.
SELECT hit_seq,
       nullif(adsh, '') AS accession_number,
       nullif(ciks[1], '') AS cik,
       nullif(trim(string_split(display_names[1], '(CIK')[1], ' -'), '') AS issuer_name,
       nullif(file_date, '') AS filing_date,
       nullif(period_ending, '') AS period_of_report,
       nullif(coalesce(form, file_type, 'D'), '') AS form_type,
       nullif(inc_states[1], '') AS state_of_incorporation,
       nullif(biz_locations[1], '') AS biz_location,
       nullif(coalesce(
           list_filter(
               list_transform(items, lambda code: CASE code
                   WHEN '06B' THEN '506(b)' WHEN '06' THEN '506(b)' WHEN '06C' THEN '506(c)'
                   WHEN '3C' THEN '3C Fund' WHEN '3C.1' THEN '3C(1)' WHEN '3C.7' THEN '3C(7)'
                   WHEN '04A5' THEN '4(a)(5)' WHEN '04' THEN 'Reg A' WHEN '05' THEN 'Rule 504' END),
               lambda label: label IS NOT NULL)[1],
           items[1]), '') AS federal_exemption
FROM scan_search_hits
