"""Customer views and referential integrity checks across the lead, deal and order systems."""
