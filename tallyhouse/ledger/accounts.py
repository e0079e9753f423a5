"""Account codes referenced by posting rules and financial statements."""

# Bank account code for each supported posting currency.
CASH_BY_CURRENCY = {"GBP": "1010", "USD": "1020", "EUR": "1030", "SGD": "1040"}

RECEIVABLES = "1100"
PREPAIDS = "1200"
EQUIPMENT = "1500"
ACCUMULATED_DEPRECIATION = "1590"
DEFERRED_REVENUE = "2100"
UNAPPLIED_CASH = "2200"
PAYABLES = "2300"
ACCRUALS = "2400"
TAX = "2500"
DEBT = "2700"
SUBSCRIPTION_REVENUE = "4100"
LEGACY_REVENUE = "4110"
PAYROLL = "6100"
EXCHANGE_DIFFERENCES = "6800"

COST_OF_SALES_PREFIX = "5"

# Account class by the first digit of the account code; all other prefixes are expenses.
CLASS_BY_PREFIX = {"1": "Asset", "2": "Liability", "3": "Equity", "4": "Revenue"}

INCOME_STATEMENT = "Income Statement"
BALANCE_SHEET = "Balance Sheet"

# Financial statement for each account class, in reporting order.
STATEMENT_BY_CLASS = {
    "Revenue": INCOME_STATEMENT,
    "Expense": INCOME_STATEMENT,
    "Asset": BALANCE_SHEET,
    "Liability": BALANCE_SHEET,
    "Equity": BALANCE_SHEET,
}

# Account classes with a normal debit balance, reported as debits minus credits.
DEBIT_CLASSES = ("Asset", "Expense")
