"""Procure to pay: supplier invoices, payments, ageing and working capital."""
