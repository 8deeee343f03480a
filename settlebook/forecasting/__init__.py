"""Monthly time series and forecasts."""
