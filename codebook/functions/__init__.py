"""Column expressions shared by the operators (names, periods, text, casting)."""
