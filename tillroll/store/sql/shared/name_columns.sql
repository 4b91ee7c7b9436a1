-- A select list: the two capitalised parts of the column contactfullname.
upper(regexp_extract(contactfullname, '^[^-]?'))
    || regexp_extract(contactfullname, '^[^-]?([^-]*)', 1) AS contactlastname,
if(contains(contactfullname, '-'),
   upper(regexp_extract(contactfullname, '(?s)-(.?)', 1))
       || regexp_extract(contactfullname, '(?s)-.?(.*)', 1),
   NULL) AS contactfirstname
