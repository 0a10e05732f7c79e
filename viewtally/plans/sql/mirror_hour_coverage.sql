WITH files AS (
  SELECT file_path, min(hour_start) AS hour_start, min(arrived_at) AS arrived_at,
         nullif(regexp_extract(file_path, '-(n[0-9]+)[^/]*$', 1), '') AS mirror
  FROM dump_files GROUP BY file_path),
per_file AS (SELECT file_path, count(*) AS lines FROM view_lines GROUP BY file_path),
per_hour AS (
  SELECT f.hour_start, count(*) AS files, count(DISTINCT f.mirror) AS mirrors, count(f.arrived_at) AS arrived,
         CAST(coalesce(sum(p.lines), 0) AS BIGINT) AS lines
  FROM files f LEFT JOIN per_file p ON f.file_path = p.file_path GROUP BY f.hour_start),
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM files)
SELECT h.hour_start, coalesce(p.files, 0) AS files, coalesce(p.mirrors, 0) AS mirrors,
       coalesce(p.arrived, 0) AS arrived, coalesce(p.lines, 0) AS lines
FROM hours h LEFT JOIN per_hour p ON h.hour_start = p.hour_start
