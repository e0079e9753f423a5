"""Domain-agnostic DataFrame operators: lookup joins, monthly series, data quality checks and hierarchies."""
