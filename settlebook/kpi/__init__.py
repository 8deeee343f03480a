"""Clean raw trade records and compute daily, monthly and regional KPIs in US dollars."""
