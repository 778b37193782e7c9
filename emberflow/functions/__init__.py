"""Column expressions shared by the operators: splitting, parsing, formatting and time arithmetic."""
