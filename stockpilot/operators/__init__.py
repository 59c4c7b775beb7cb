"""DataFrame operators of the planning workload."""
