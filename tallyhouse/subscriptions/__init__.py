"""Recurring revenue: events, monthly states, ARR movement, retention, billing and pricing."""
