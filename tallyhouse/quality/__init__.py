"""Data quality tests, exception reports, reconciliations and the release gate."""
