"""Call list outcome analysis and agent workload planning."""
