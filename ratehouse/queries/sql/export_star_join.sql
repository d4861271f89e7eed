-- include flat_rates
