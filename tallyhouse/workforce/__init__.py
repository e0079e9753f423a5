"""Headcount, compensation, payroll and the reporting hierarchy."""
