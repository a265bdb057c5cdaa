SELECT booking_id, match_text FROM labelled_ledger
