"""Column expressions shared by the operators (text, phones, durations, dates, formats)."""
