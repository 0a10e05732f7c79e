WITH parsed AS (@parsed_lines)
SELECT project, count(*) AS lines, CAST(sum(hits) AS BIGINT) AS hits
FROM parsed WHERE well_formed AND dotted GROUP BY project
