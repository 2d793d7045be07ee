"""Column -> Column expressions: time buckets, labels and text rules."""
