"""The general ledger: postings, trial balance, statements, controls and the month-end close."""
