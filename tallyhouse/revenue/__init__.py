"""Revenue recognition, deferred revenue and the billing-to-revenue waterfall."""
