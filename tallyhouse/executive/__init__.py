"""Company-wide reporting across all finance domains."""
