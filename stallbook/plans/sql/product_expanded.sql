SELECT * EXCLUDE (line_no)
FROM expanded_lines
