"""Column expressions: months, report text, units and identifiers."""
