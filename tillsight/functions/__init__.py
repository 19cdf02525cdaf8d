"""Column builders: dates, segment rules and model formulas."""
