WITH parsed AS (@parsed_lines),
paired AS (SELECT *, value = lag(value) OVER (PARTITION BY file_path ORDER BY line_no) AS is_repeat FROM parsed)
SELECT file_path, count(*) AS lines,
       count(*) FILTER (WHERE coalesce(is_repeat, false)) AS repeated_lines,
       CAST(coalesce(sum(hits) FILTER (WHERE coalesce(is_repeat, false) AND well_formed AND NOT dotted), 0) AS BIGINT)
         AS repeated_hits
FROM paired GROUP BY file_path
