SELECT booking_id, amount FROM labelled_ledger
