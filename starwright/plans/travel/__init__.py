"""The travel warehouse: 17 tables covering border arrivals, airports, temperatures and city populations."""
