WITH parsed AS (@parsed_lines),
pages AS (SELECT project AS lang, title, sum(hits) AS hits FROM parsed WHERE well_formed AND NOT dotted GROUP BY 1, 2),
langs AS (SELECT lang, count(*) AS page_count, CAST(sum(hits) AS BIGINT) AS hits FROM pages GROUP BY lang)
SELECT row_number() OVER (ORDER BY page_count DESC, lang ASC) AS pos,
       lang || chr(9) || CAST(page_count AS VARCHAR) || chr(9) || CAST(hits AS VARCHAR) || chr(9)
       || CAST(CAST(hits AS DOUBLE) / page_count AS VARCHAR) AS line
FROM langs
