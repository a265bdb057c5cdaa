SELECT * EXCLUDE (kind, line_text, flaw) FROM raw_lines WHERE kind = 'download' AND flaw IS NULL
