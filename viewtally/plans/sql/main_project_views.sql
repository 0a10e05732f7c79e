WITH parsed AS (@parsed_lines)
SELECT line_id, project, title, hits FROM parsed WHERE well_formed AND NOT dotted
