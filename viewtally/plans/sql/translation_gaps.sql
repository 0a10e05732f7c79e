WITH parsed AS (@parsed_lines),
totals AS (SELECT project AS lang, title, sum(hits) AS hits FROM parsed WHERE well_formed AND NOT dotted GROUP BY ALL),
titles AS (SELECT title, count(*) AS languages, sum(hits) AS world_hits FROM totals WHERE hits > 0 GROUP BY title HAVING count(*) >= 2),
gaps AS (SELECT l.lang, t.* FROM (SELECT DISTINCT lang FROM totals) l CROSS JOIN titles t ANTI JOIN totals h ON h.lang = l.lang AND h.title = t.title)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY world_hits DESC, title) AS pos, title,
       CAST(world_hits AS BIGINT) AS world_hits, languages
FROM gaps QUALIFY pos <= 20
