SELECT *, CASE WHEN json_valid(line_text) AND ltrim(line_text) LIKE '{%' THEN line_text END AS record
FROM landing_lines
WHERE trim(line_text, ' ') <> ''
