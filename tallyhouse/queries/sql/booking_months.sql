SELECT booking_id, year_month FROM labelled_ledger
