"""Scalar column functions: name building, date keys, exact line totals, search patterns,
format checks and reproducible hash draws."""
