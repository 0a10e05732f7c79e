WITH parsed AS (@parsed_lines),
files AS (SELECT file_path, arg_min(hour_start, file_id) AS hour_start, arg_min_null(arrived_at, file_id) AS arrived_at
          FROM dump_files GROUP BY file_path),
per_file AS (SELECT file_path, sum(hits) AS hits FROM parsed WHERE well_formed AND NOT dotted GROUP BY file_path),
arrived AS (SELECT CAST(timezone('UTC', f.hour_start) AS DATE) AS day, coalesce(p.hits, 0) AS hits,
                   greatest(floor((epoch_us(f.arrived_at) - epoch_us(f.hour_start)) / 3600e6), 0)::BIGINT AS delay_hours
            FROM files f LEFT JOIN per_file p USING (file_path) WHERE f.arrived_at IS NOT NULL),
delays AS (SELECT DISTINCT day, delay_hours FROM arrived)
SELECT d.day, d.delay_hours, count(*) FILTER (a.delay_hours <= d.delay_hours) AS files,
       CAST(coalesce(sum(a.hits) FILTER (a.delay_hours <= d.delay_hours), 0) AS BIGINT) AS hits,
       CAST(coalesce(sum(a.hits) FILTER (a.delay_hours <= d.delay_hours), 0) AS DOUBLE) / CAST(nullif(sum(a.hits), 0) AS DOUBLE) AS share
FROM delays d JOIN arrived a USING (day) GROUP BY d.day, d.delay_hours
