WITH parsed AS (@parsed_lines),
files AS (SELECT file_path, min(hour_start) AS hour_start FROM dump_files GROUP BY file_path),
per_lang AS (
  SELECT CAST(timezone('UTC', f.hour_start) AS DATE) AS day, p.project AS lang, CAST(sum(p.hits) AS BIGINT) AS hits
  FROM parsed p JOIN files f ON p.file_path = f.file_path
  WHERE p.well_formed AND NOT p.dotted
  GROUP BY 1, 2)
SELECT day, lang, hits, CAST(hits AS DOUBLE) / CAST(sum(hits) OVER (PARTITION BY day) AS DOUBLE) AS share
FROM per_lang
