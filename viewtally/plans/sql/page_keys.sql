WITH parsed AS (@parsed_lines)
SELECT line_id, project AS lang, title, project || '.' || title AS page
FROM parsed WHERE well_formed AND NOT dotted
