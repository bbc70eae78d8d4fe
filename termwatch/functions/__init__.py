"""Column expressions for dates, grades, buildings and text."""
