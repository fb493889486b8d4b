"""Column expressions shared by the operators: rules, calendar, exact ratios."""
