-- Example user query: recorded documents per document type and recording year,
-- with how many name at least one lot and their total stated amount.
SELECT
    m.doctype,
    year(m.recordedfiled) AS recorded_year,
    count(*) AS documents,
    count_if(l.documentid IS NOT NULL) AS with_lots,
    sum(m.docamount) AS total_amount
FROM deed_master m
LEFT JOIN (SELECT DISTINCT documentid FROM deed_legals) l ON l.documentid = m.documentid
GROUP BY m.doctype, year(m.recordedfiled)
