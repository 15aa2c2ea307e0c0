"""Column expressions shared by the reports: text matching, grade scales, dates, text coercion."""
