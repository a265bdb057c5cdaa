-- Each input file decoded as ISO-8859-1 and cut into lines, header and footer.
WITH decoded AS (
    SELECT * EXCLUDE (content),
        array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], '') AS text
    FROM named_files
),
cut AS (
    SELECT * EXCLUDE (text),
        regexp_split_to_array(nullif(regexp_replace(text, '(\r?\n)+$', ''), ''), '\r?\n') AS all_lines,
        CASE kind WHEN 'history' THEN 1 ELSE 5 END AS header_at
    FROM decoded
),
whole AS (
    SELECT * EXCLUDE (all_lines), CASE WHEN kind = 'history' OR len(all_lines) >= 6 THEN all_lines END AS lines
    FROM cut
),
parts AS (
    SELECT *,
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(lines[header_at] || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS header,
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(lines[3] || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS opening_line,
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(lines[-1] || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS footer
    FROM whole
)
SELECT *,
    coalesce(list_sort(header) = list_sort([
        'Buchungstag', 'Wert', 'Umsatzart', 'Begünstigter / Auftraggeber', 'Verwendungszweck', 'IBAN', 'BIC',
        'Kundenreferenz', 'Mandatsreferenz ', 'Gläubiger ID', 'Fremde Gebühren', 'Betrag', 'Abweichender Empfänger',
        'Anzahl der Aufträge', 'Anzahl der Schecks', 'Soll', 'Haben', 'Währung'
    ]), false) AS header_ok
FROM parts
