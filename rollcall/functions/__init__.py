"""Column expressions: UTC calendar arithmetic, release lines, platform rules and JSON values."""
