WITH parsed AS (@parsed_lines),
files AS (SELECT file_path, arg_min(hour_start, file_id) AS hour_start FROM dump_files GROUP BY file_path),
hours AS (SELECT DISTINCT hour_start, epoch(hour_start)::BIGINT % 86400 AS time FROM files),
hourly AS (SELECT p.project || '.' || p.title AS page, f.hour_start, sum(p.hits) AS hits
           FROM parsed p JOIN files f USING (file_path) WHERE p.well_formed AND NOT p.dotted GROUP BY ALL),
-- Pages that never had 100 hits in an hour cannot stand out.
pages AS (SELECT page FROM hourly GROUP BY page HAVING max(hits) >= 100),
filled AS (SELECT page, h.hour_start, h.time, coalesce(t.hits, 0) AS hits
           FROM pages CROSS JOIN hours h LEFT JOIN hourly t USING (page, hour_start)),
judged AS (SELECT a.page, a.hour_start, a.hits, quantile_disc(b.hits, 0.5) AS usual
           FROM filled a JOIN filled b ON a.page = b.page AND a.time = b.time AND a.hour_start <> b.hour_start
           GROUP BY ALL HAVING count(*) >= 2)
SELECT page, hour_start, CAST(hits AS BIGINT) AS hits, CAST(usual AS BIGINT) AS usual,
       CASE WHEN hits >= 100 AND hits >= 10 * usual THEN 'high' ELSE 'low' END AS kind
FROM judged WHERE (hits >= 100 AND hits >= 10 * usual) OR (usual >= 100 AND usual >= 10 * hits)
