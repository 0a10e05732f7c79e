WITH parsed AS (@parsed_lines),
pages AS (SELECT project AS lang, title, sum(hits) AS hits FROM parsed WHERE well_formed AND NOT dotted GROUP BY 1, 2)
SELECT CAST(0 AS INTEGER) AS n, 'sites' AS report, CAST(0 AS BIGINT) AS "rows"
UNION ALL SELECT 0, 'langs', 0
UNION ALL SELECT -1, 'sites', (SELECT count(*) FROM pages)
UNION ALL SELECT -1, 'langs', (SELECT count(DISTINCT lang) FROM pages)
