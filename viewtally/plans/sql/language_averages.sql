WITH parsed AS (@parsed_lines),
pages AS (SELECT project AS lang, title, sum(hits) AS hits FROM parsed WHERE well_formed AND NOT dotted GROUP BY 1, 2)
SELECT lang, count(*) AS page_count, CAST(sum(hits) AS BIGINT) AS hits, CAST(sum(hits) AS DOUBLE) / count(*) AS avg_hits
FROM pages GROUP BY lang
