WITH once AS (SELECT DISTINCT page, batch_id, hits FROM saved_totals),
pages AS (SELECT page, CAST(sum(hits) AS BIGINT) AS hits FROM once GROUP BY page)
SELECT page, hits, row_number() OVER (ORDER BY hits DESC, page ASC) AS pos
FROM pages WHERE hits IN (SELECT DISTINCT hits FROM pages ORDER BY hits DESC LIMIT 20)
