-- Every view_lines row with its fields parsed and classified (DuckDB).
SELECT line_id, file_path, line_no, value, project, title, hits,
       coalesce(contains(project, '.'), false) AS dotted,
       coalesce(project <> '' AND n_fields >= 3 AND hits IS NOT NULL, false) AS well_formed
FROM (
  SELECT *, f[1] AS project, f[2] AS title, len(f) AS n_fields,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS hits
  FROM (SELECT *, regexp_split_to_array(value, '[ \t\n\v\f\r]+') AS f FROM view_lines) split
) typed
