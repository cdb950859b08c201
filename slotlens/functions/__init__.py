"""Column expressions shared by the operators: standardization, flags and measures."""
