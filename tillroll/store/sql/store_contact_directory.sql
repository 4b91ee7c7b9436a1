WITH parts AS (
    SELECT contactfullname, trim(split_part(contactfullname, '-', 1), ' ') AS family,
           if(contains(contactfullname, '-'),
              trim(regexp_extract(contactfullname, '(?s)-(.*)', 1), ' '), NULL) AS given
    FROM store_lines_raw
    WHERE contactfullname IS NOT NULL
)
SELECT upper(family[:1]) || lower(family[2:]) AS contactlastname,
       upper(given[:1]) || lower(given[2:]) AS contactfirstname,
       count(*) AS line_count, count(DISTINCT contactfullname) AS spellings
FROM parts
GROUP BY ALL
