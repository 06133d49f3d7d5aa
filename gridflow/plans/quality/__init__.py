"""Data quality reports on the readings, and on the rows that the exports drop or duplicate."""
