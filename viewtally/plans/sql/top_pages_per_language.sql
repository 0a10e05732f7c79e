WITH parsed AS (@parsed_lines),
pages AS (SELECT project AS lang, title, CAST(sum(hits) AS BIGINT) AS hits
          FROM parsed WHERE well_formed AND NOT dotted GROUP BY project, title),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY lang ORDER BY hits DESC) AS dr FROM pages)
SELECT lang, title, hits, row_number() OVER (PARTITION BY lang ORDER BY hits DESC, title ASC) AS pos
FROM ranked WHERE dr <= 3
