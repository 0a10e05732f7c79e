WITH once AS (SELECT DISTINCT page, batch_id, hits FROM saved_totals),
pages AS (SELECT page, sum(hits) AS hits FROM once GROUP BY page),
langs AS (SELECT split_part(page, '.', 1) AS lang, count(*) AS page_count, CAST(sum(hits) AS BIGINT) AS hits
          FROM pages GROUP BY 1)
SELECT lang, page_count, hits, CAST(hits AS DOUBLE) / page_count AS avg_hits,
       row_number() OVER (ORDER BY page_count DESC, lang ASC) AS pos
FROM langs
