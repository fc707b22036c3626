"""Lead analyses: rosters, repeat leads, phone typos, and desk and agent performance."""
