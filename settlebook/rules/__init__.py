"""The bank's business rules: calendar, settlement, failure risk, economics and allocation."""
