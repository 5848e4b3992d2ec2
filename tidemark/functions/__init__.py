"""Column expressions shared by the operators: time helpers, safe arithmetic, sizing and exit rules."""
