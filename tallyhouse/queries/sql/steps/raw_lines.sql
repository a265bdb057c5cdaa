-- Booking lines as text fields, with any flaw of header or field count.
WITH numbered AS (
    SELECT file_path, kind, branch, account_no, sub_account, downloaded_at, header_at, header, header_ok,
        len(lines) AS line_count, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text
    FROM opened_files
),
body AS (
    SELECT *,
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields,
        regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^";][^;]*|);)*') AS is_closed
    FROM numbered
    WHERE line_no > header_at AND line_text <> '' AND (kind = 'history' OR line_no < line_count)
)
SELECT file_path, line_no, branch, account_no, sub_account, kind, downloaded_at, line_text,
    nullif(fields[list_position(header, 'Buchungstag')], '') AS booking_date,
    nullif(fields[list_position(header, 'Wert')], '') AS value_date,
    nullif(fields[list_position(header, 'Umsatzart')], '') AS booking_type,
    nullif(fields[list_position(header, 'Begünstigter / Auftraggeber')], '') AS counterparty,
    nullif(fields[list_position(header, 'Verwendungszweck')], '') AS purpose,
    nullif(fields[list_position(header, 'IBAN')], '') AS iban,
    nullif(fields[list_position(header, 'BIC')], '') AS bic,
    nullif(fields[list_position(header, 'Kundenreferenz')], '') AS customer_ref,
    nullif(fields[list_position(header, 'Mandatsreferenz ')], '') AS mandate_ref,
    nullif(fields[list_position(header, 'Gläubiger ID')], '') AS creditor_id,
    nullif(fields[list_position(header, 'Fremde Gebühren')], '') AS third_party_fees,
    nullif(fields[list_position(header, 'Betrag')], '') AS stated_amount,
    nullif(fields[list_position(header, 'Abweichender Empfänger')], '') AS alternate_payee,
    nullif(fields[list_position(header, 'Anzahl der Aufträge')], '') AS order_count,
    nullif(fields[list_position(header, 'Anzahl der Schecks')], '') AS cheque_count,
    nullif(fields[list_position(header, 'Soll')], '') AS debit,
    nullif(fields[list_position(header, 'Haben')], '') AS credit,
    nullif(fields[list_position(header, 'Währung')], '') AS currency,
    CASE WHEN NOT header_ok THEN 'header' WHEN NOT is_closed OR len(fields) <> 18 THEN 'fields' END AS flaw
FROM body
