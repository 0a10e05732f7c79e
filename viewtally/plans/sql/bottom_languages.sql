WITH parsed AS (@parsed_lines),
pages AS (SELECT project AS lang, title, sum(hits) AS hits FROM parsed WHERE well_formed AND NOT dotted GROUP BY 1, 2),
langs AS (SELECT lang, count(*) AS page_count, CAST(sum(hits) AS BIGINT) AS hits FROM pages GROUP BY lang),
kept AS (SELECT * FROM langs WHERE page_count IN (SELECT DISTINCT page_count FROM langs ORDER BY page_count ASC LIMIT 2))
SELECT lang, page_count, hits, CAST(hits AS DOUBLE) / page_count AS avg_hits,
       row_number() OVER (ORDER BY page_count ASC, lang ASC) AS pos
FROM kept
