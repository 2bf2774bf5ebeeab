"""DataFrame operators: inventory coefficients, weather, demand, rebalancing, load, emissions
and validation. Each takes and returns DataFrames and adds no action of its own."""
