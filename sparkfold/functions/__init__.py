"""Column expressions shared by the reports: cleaning, parsing and tokenising."""
