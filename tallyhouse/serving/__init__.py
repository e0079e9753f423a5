"""Serving layer: file exports, dashboard slices and dashboard queries."""
