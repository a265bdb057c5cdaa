"""DataFrame transformations over the bookings of any number of accounts."""
