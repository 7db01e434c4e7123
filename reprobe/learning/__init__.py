"""Models fitted to the log. Spark aggregates the runs into counts before fitting."""
