"""DataFrame -> DataFrame operators, grouped by the question they serve."""
