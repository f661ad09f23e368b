"""Column expressions: message parsing, validation, scoring, time buckets and peak hours."""
