"""Column expressions: zone-less time buckets, report fields and region codes."""
