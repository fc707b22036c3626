"""Job entry points that validate inputs, run an analysis and write the results."""
