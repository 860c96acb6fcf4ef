"""Column expressions: parsing helpers, label dictionaries and business rules."""
