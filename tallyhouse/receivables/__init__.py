"""Order to cash: invoices, receipts, allocations, ageing and collections."""
