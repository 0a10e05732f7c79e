WITH parsed AS (@parsed_lines),
files AS (SELECT file_path, arg_min(hour_start, file_id) AS hour_start FROM dump_files GROUP BY file_path),
daily AS (SELECT CAST(timezone('UTC', f.hour_start) AS DATE) AS day, p.project || '.' || p.title AS page,
                 CAST(sum(p.hits) AS BIGINT) AS hits
          FROM parsed p JOIN files f ON p.file_path = f.file_path WHERE p.well_formed AND NOT p.dotted GROUP BY 1, 2),
days AS (SELECT DISTINCT day FROM daily),
compared AS (SELECT a.day FROM days a JOIN days b ON a.day = b.day + 1),
now AS (SELECT * FROM daily WHERE day IN (SELECT day FROM compared)),
risen AS (SELECT now.day, now.page, now.hits, coalesce(b.hits, 0) AS hits_before, now.hits - coalesce(b.hits, 0) AS rise
          FROM now LEFT JOIN daily b ON b.page = now.page AND b.day + 1 = now.day
          UNION ALL
          SELECT c.day, b.page, 0, b.hits, -b.hits FROM compared c JOIN daily b ON b.day + 1 = c.day
          WHERE NOT EXISTS (SELECT 1 FROM now WHERE now.day = c.day AND now.page = b.page)),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY day ORDER BY rise DESC) AS r FROM risen WHERE rise > 0)
SELECT day, page, hits, hits_before, rise, row_number() OVER (PARTITION BY day ORDER BY rise DESC, page) AS pos
FROM ranked WHERE r <= 20
