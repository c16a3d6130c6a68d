${reports/top_countries}
