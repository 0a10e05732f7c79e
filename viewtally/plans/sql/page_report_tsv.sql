WITH parsed AS (@parsed_lines),
pages AS (SELECT project || '.' || title AS page, CAST(sum(hits) AS BIGINT) AS hits
          FROM parsed WHERE well_formed AND NOT dotted GROUP BY project, title)
SELECT row_number() OVER (ORDER BY hits DESC, page ASC) AS pos, page || chr(9) || CAST(hits AS VARCHAR) AS line
FROM pages
