"""Budgets, allocated actuals, forecast scenarios and variances."""
