"""Column expressions for text, dates, rates, phone numbers and routing rules."""
