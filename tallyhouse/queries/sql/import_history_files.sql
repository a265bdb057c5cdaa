SELECT * EXCLUDE (kind, downloaded_at, line_text, flaw, reject_reason) FROM valid_lines WHERE kind = 'history'
