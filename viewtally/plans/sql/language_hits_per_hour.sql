WITH parsed AS (@parsed_lines),
files AS (SELECT file_path, min(hour_start) AS hour_start FROM dump_files GROUP BY file_path)
SELECT f.hour_start, p.project AS lang, count(*) AS lines, CAST(sum(p.hits) AS BIGINT) AS hits
FROM parsed p JOIN files f ON p.file_path = f.file_path
WHERE p.well_formed AND NOT p.dotted
GROUP BY 1, 2
