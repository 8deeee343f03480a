"""Data quality checks and profiles that report a book's violations of the warehouse constraints."""
