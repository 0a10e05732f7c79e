WITH parsed AS (@parsed_lines),
pages AS (SELECT project AS lang, title, sum(hits) AS hits FROM parsed WHERE well_formed AND NOT dotted GROUP BY 1, 2),
langs AS (SELECT lang, sum(hits) AS hits FROM pages GROUP BY 1)
SELECT 'page' AS level, lang || '.' || title AS name, CAST(hits AS BIGINT) AS hits
FROM pages WHERE hits > 2147483647 OR hits < -2147483648
UNION ALL
SELECT 'language', lang, CAST(hits AS BIGINT) FROM langs WHERE hits > 2147483647 OR hits < -2147483648
