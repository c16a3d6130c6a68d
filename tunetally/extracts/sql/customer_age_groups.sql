SELECT *, ${reports/age_group} AS age_group FROM (${customer_ages})
