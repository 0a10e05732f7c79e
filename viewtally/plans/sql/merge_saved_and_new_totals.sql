WITH parsed AS (@parsed_lines),
once AS (SELECT DISTINCT page, batch_id, hits FROM saved_totals),
saved AS (SELECT page, sum(hits) AS hits, count(*) AS batches FROM once GROUP BY page),
new AS (SELECT project || '.' || title AS page, sum(hits) AS hits
        FROM parsed WHERE well_formed AND NOT dotted GROUP BY project, title)
SELECT coalesce(s.page, n.page) AS page,
       CAST(coalesce(s.hits, 0) + coalesce(n.hits, 0) AS BIGINT) AS hits,
       coalesce(s.batches, 0) AS batches,
       n.page IS NOT NULL AS in_logs
FROM saved s FULL OUTER JOIN new n ON s.page = n.page
