"""Graph analysis of the city's zones. Rides are first aggregated to one row per route, which dominates the cost."""
