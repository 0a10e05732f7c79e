WITH parsed AS (@parsed_lines),
files AS (SELECT file_path, arg_min(hour_start, file_id) AS hour_start FROM dump_files GROUP BY file_path),
page AS (SELECT f.hour_start, p.hits FROM parsed p JOIN files f USING (file_path)
         WHERE p.well_formed AND p.project = 'en' AND p.title = 'Front_Gate')
SELECT h.hour_start, count(p.hits) AS lines, CAST(coalesce(sum(p.hits), 0) AS BIGINT) AS hits
FROM (SELECT DISTINCT hour_start FROM files) h LEFT JOIN page p USING (hour_start)
GROUP BY h.hour_start
