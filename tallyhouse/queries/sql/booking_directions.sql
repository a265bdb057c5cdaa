SELECT booking_id, direction FROM labelled_ledger
