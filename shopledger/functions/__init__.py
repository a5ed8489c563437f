"""Column expressions shared by the operators: money, dates, ratios and text keys."""
