SELECT * FROM ledger_bookings
