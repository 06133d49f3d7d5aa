SELECT * FROM enriched_with_rates
