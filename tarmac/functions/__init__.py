"""Column expressions: flight predicates, text parsing and number formatting."""
