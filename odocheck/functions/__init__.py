"""Column expressions shared by the operators: days, flags and labels."""
