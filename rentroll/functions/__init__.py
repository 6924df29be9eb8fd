"""Column expressions and a Python HTML parser."""
