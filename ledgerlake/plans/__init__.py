"""Report and load plans built from the operators and rules."""
