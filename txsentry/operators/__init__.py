"""DataFrame-to-DataFrame operators of the screening workload."""
