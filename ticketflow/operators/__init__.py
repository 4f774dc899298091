"""DataFrame -> DataFrame operators: cleaning, demand, routes, revenue, service,
intervals, data quality and current state."""
