WITH parsed AS (@parsed_lines),
pages AS (SELECT project AS lang, title, sum(hits) AS hits FROM parsed WHERE well_formed AND NOT dotted GROUP BY 1, 2)
SELECT lang, regexp_extract(title, '^(Media|Special|Talk|User|User_talk|Project|Project_talk|Wikipedia|Wikipedia_talk|File|File_talk|Image|Image_talk|MediaWiki|MediaWiki_talk|Template|Template_talk|Help|Help_talk|Category|Category_talk|Portal|Portal_talk|Draft|Draft_talk|Module|Module_talk):', 1) AS namespace, count(*) AS pages,
       CAST(sum(hits) AS BIGINT) AS hits
FROM pages GROUP BY 1, 2
