SELECT booking_id, branch, account_no, sub_account, direction, match_text, category, year_month, amount
FROM labelled_ledger
