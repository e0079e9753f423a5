"""Spark SQL expression builders for safe casts, hash keys, monetary arithmetic and dates."""
