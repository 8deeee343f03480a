"""Measures, period-over-period comparisons and datasets for the dashboard visuals."""
