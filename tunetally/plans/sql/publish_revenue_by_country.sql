${reports/revenue_by_country}
