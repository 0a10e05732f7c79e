WITH parsed AS (@parsed_lines),
sites AS (SELECT split_part(project, '.', 1) AS lang, title, hits, project LIKE '%.m' AS mobile
          FROM parsed WHERE well_formed AND regexp_full_match(project, '[^.]+(\.m)?'))
SELECT lang, title, CAST(sum(CASE WHEN mobile THEN 0 ELSE hits END) AS BIGINT) AS desktop_hits,
       CAST(sum(CASE WHEN mobile THEN hits ELSE 0 END) AS BIGINT) AS mobile_hits, CAST(sum(hits) AS BIGINT) AS hits
FROM sites GROUP BY 1, 2
