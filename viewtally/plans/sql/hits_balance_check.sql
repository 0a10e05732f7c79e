WITH parsed AS (@parsed_lines),
main AS (SELECT * FROM parsed WHERE well_formed AND NOT dotted),
pages AS (SELECT project AS lang, title, sum(hits) AS hits FROM main GROUP BY 1, 2),
langs AS (SELECT lang, count(*) AS page_count, sum(hits) AS hits FROM pages GROUP BY 1)
SELECT (SELECT count(*) FROM parsed) AS lines_read,
       (SELECT count(*) FROM main) AS main_lines,
       (SELECT CAST(coalesce(sum(hits), 0) AS BIGINT) FROM main) AS view_hits,
       (SELECT count(*) FROM pages) AS page_rows,
       (SELECT CAST(coalesce(sum(hits), 0) AS BIGINT) FROM pages) AS page_hits,
       (SELECT count(*) FROM langs) AS lang_rows,
       (SELECT CAST(coalesce(sum(page_count), 0) AS BIGINT) FROM langs) AS lang_page_count,
       (SELECT CAST(coalesce(sum(hits), 0) AS BIGINT) FROM langs) AS lang_hits
