"""Analytics views over the star schema, with amounts in each trade's original currency."""
