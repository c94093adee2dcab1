"""DataFrame-to-DataFrame operators. Columns, thresholds and durations are parameters."""
