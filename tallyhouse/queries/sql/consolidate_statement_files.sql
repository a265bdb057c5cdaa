SELECT * EXCLUDE (kind, downloaded_at, line_text, flaw, reject_reason) FROM merged_lines
