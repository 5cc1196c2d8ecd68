"""DataFrame-to-DataFrame operators: generic frame work, the four workloads, and graph algorithms."""
