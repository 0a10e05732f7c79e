WITH parsed AS (@parsed_lines),
files AS (SELECT file_path, arg_min(hour_start, file_id) AS hour_start FROM dump_files GROUP BY file_path),
hourly AS (SELECT CAST(timezone('UTC', f.hour_start) AS DATE) AS day, p.project, p.title,
                  (epoch(f.hour_start)::BIGINT // 3600) % 24 AS hour, sum(p.hits) AS hits
           FROM parsed p JOIN files f USING (file_path) WHERE p.well_formed GROUP BY ALL)
SELECT day, project, title, CAST(sum(hits) AS BIGINT) AS hits,
       string_agg(chr(CAST(65 + hour AS INTEGER)) || hits, '' ORDER BY hour) AS hours
FROM hourly GROUP BY day, project, title
