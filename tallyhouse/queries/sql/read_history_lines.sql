SELECT * EXCLUDE (kind, downloaded_at, line_text, flaw) FROM raw_lines WHERE kind = 'history' AND flaw IS NULL
