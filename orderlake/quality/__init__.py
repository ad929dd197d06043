"""Data quality checks for landing zone files, staged rows, incoming updates and stored orders."""
