"""Column expressions: cleaning rules, calendar arithmetic, planning rules and error metrics."""
