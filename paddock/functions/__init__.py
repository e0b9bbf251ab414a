"""Column expressions shared by the operators: points scales, exact rounding, durations."""
