"""Churn and late-payment models with their back-tests."""
