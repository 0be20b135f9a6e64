"""Column expressions: cleaning, number checks, rounding, lookups and tokenising."""
