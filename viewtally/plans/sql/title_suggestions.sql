WITH parsed AS (@parsed_lines),
pages AS (SELECT project AS lang, title, CAST(sum(hits) AS BIGINT) AS hits
          FROM parsed WHERE well_formed AND NOT dotted GROUP BY 1, 2 HAVING sum(hits) > 0),
begun AS (SELECT lang, array_to_string(list_slice(regexp_extract_all(title, '(?s).'), 1, n), '') AS prefix, title, hits
          FROM pages, (SELECT unnest([1, 2, 3]) AS n) WHERE n <= len(regexp_extract_all(title, '(?s).'))),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, prefix ORDER BY hits DESC, title) AS pos FROM begun)
SELECT lang, prefix, pos, title, hits FROM ranked WHERE pos <= 10
