"""Standard reports and additional analyses of amendments, demand and trends."""
