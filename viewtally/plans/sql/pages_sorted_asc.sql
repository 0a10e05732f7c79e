WITH parsed AS (@parsed_lines),
pages AS (SELECT project || '.' || title AS page, CAST(sum(hits) AS BIGINT) AS hits
          FROM parsed WHERE well_formed AND NOT dotted GROUP BY project, title)
SELECT page, hits, row_number() OVER (ORDER BY hits ASC, page ASC) AS pos
FROM pages

