"""Column expressions: time buckets, text-time parsing and score helpers."""
