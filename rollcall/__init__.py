"""Daily connection counts, audits and usage reports from database client handshakes, on Spark."""
