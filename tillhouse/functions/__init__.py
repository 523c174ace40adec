"""Column expressions shared by the jobs: dates, measures, business rules and text cleaning."""
