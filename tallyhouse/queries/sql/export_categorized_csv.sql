WITH rendered AS (
    SELECT branch, account_no, sub_account, booking_date, booking_id,
        array_to_string([
            CASE WHEN regexp_matches(field, '[;"]') THEN '"' || replace(field, '"', '""') || '"'
                ELSE coalesce(field, '') END
            FOR field IN [
                strftime(booking_date, '%d.%m.%Y'), strftime(value_date, '%d.%m.%Y'), booking_type, counterparty,
                purpose, iban, bic, customer_ref, mandate_ref, creditor_id, third_party_fees,
                replace(amount::VARCHAR, '.', ','), alternate_payee, order_count, cheque_count,
                replace(debit::VARCHAR, '.', ','), replace(credit::VARCHAR, '.', ','), currency,
                direction, match_text, category, year_month
            ]
        ], ';') AS line_text
    FROM labelled_ledger
),
writable AS (SELECT * FROM rendered WHERE NOT regexp_matches(line_text, '[\r\n]|[^\x00-\xFF]'))
SELECT branch, account_no, sub_account,
    1 + row_number() OVER (PARTITION BY branch, account_no, sub_account ORDER BY booking_date DESC, booking_id)
        AS line_no,
    line_text
FROM writable
UNION ALL
SELECT DISTINCT branch, account_no, sub_account, 1,
    'Buchungstag;Wert;Umsatzart;Begünstigter / Auftraggeber;Verwendungszweck;IBAN;BIC;Kundenreferenz;'
    || 'Mandatsreferenz ;Gläubiger ID;Fremde Gebühren;Betrag;Abweichender Empfänger;Anzahl der Aufträge;'
    || 'Anzahl der Schecks;Soll;Haben;Währung;Aus_Ein;Kriterienquellen;Kategorie;JahrMonat'
FROM writable
