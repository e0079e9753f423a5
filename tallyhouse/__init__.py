"""A Spark finance data warehouse that builds ledgers, marts and controls from raw extracts."""
