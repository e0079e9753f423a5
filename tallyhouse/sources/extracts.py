"""Schemas for the twelve source extracts, mapping each raw text column to its logical type."""

from tallyhouse.sources.staging import Extract, ColumnKind

_AUDIT_COLUMNS = {
    "is_defect_flag": ColumnKind.FLAG,
    "defect_type": ColumnKind.TEXT,
    "created_at": ColumnKind.DAY,
}

_VENDOR_INVOICE_LINE_COLUMNS = {
    "account_code": ColumnKind.CODE,
    "expense_category": ColumnKind.TEXT,
    "service_period_start": ColumnKind.DAY,
    "service_period_end": ColumnKind.DAY,
    "line_description": ColumnKind.TEXT,
    "line_amount_local": ColumnKind.NUMBER,
    "line_amount_gbp": ColumnKind.NUMBER,
}

CUSTOMERS = Extract(
    "billing",
    "billing_customers",
    {
        "customer_id": ColumnKind.CODE,
        "legacy_id": ColumnKind.CODE,
        "customer_name": ColumnKind.TEXT,
        "customer_segment": ColumnKind.TEXT,
        "industry": ColumnKind.TEXT,
        "region_id": ColumnKind.CODE,
        "currency_code": ColumnKind.CODE,
        "cohort_year": ColumnKind.INTEGER,
        "is_acquired_customer": ColumnKind.FLAG,
        "acquisition_source": ColumnKind.TEXT,
        "created_date": ColumnKind.DAY,
        "customer_status": ColumnKind.TEXT,
        "active_flag": ColumnKind.FLAG,
    },
)

SUBSCRIPTIONS = Extract(
    "billing",
    "billing_subscriptions",
    {
        "subscription_id": ColumnKind.CODE,
        "customer_id": ColumnKind.CODE,
        "product_id": ColumnKind.CODE,
        "customer_segment": ColumnKind.TEXT,
        "plan_tier": ColumnKind.TEXT,
        "contract_start_date": ColumnKind.DAY,
        "contract_end_date": ColumnKind.DAY,
        "contract_term_months": ColumnKind.INTEGER,
        "billing_frequency": ColumnKind.TEXT,
        "billing_anchor_day": ColumnKind.INTEGER,
        "contract_status": ColumnKind.TEXT,
        "mrr_local": ColumnKind.NUMBER,
        "mrr_gbp": ColumnKind.NUMBER,
        "arr_local": ColumnKind.NUMBER,
        "arr_gbp": ColumnKind.NUMBER,
        "currency": ColumnKind.CODE,
        "payment_terms": ColumnKind.TEXT,
        "auto_renew_flag": ColumnKind.FLAG,
        "discount_pct": ColumnKind.NUMBER,
        "acquisition_source": ColumnKind.TEXT,
        **_AUDIT_COLUMNS,
    },
)

EVENTS = Extract(
    "billing",
    "subscription_events",
    {
        "event_id": ColumnKind.CODE,
        "subscription_id": ColumnKind.CODE,
        "customer_id": ColumnKind.CODE,
        "event_sequence": ColumnKind.INTEGER,
        "event_date": ColumnKind.DAY,
        "event_type": ColumnKind.TEXT,
        "event_reason": ColumnKind.TEXT,
        "previous_mrr_local": ColumnKind.NUMBER,
        "new_mrr_local": ColumnKind.NUMBER,
        "mrr_delta_local": ColumnKind.NUMBER,
        "previous_mrr_gbp": ColumnKind.NUMBER,
        "new_mrr_gbp": ColumnKind.NUMBER,
        "mrr_delta_gbp": ColumnKind.NUMBER,
        "previous_arr_local": ColumnKind.NUMBER,
        "new_arr_local": ColumnKind.NUMBER,
        "arr_delta_local": ColumnKind.NUMBER,
        "previous_arr_gbp": ColumnKind.NUMBER,
        "new_arr_gbp": ColumnKind.NUMBER,
        "arr_delta_gbp": ColumnKind.NUMBER,
        "currency": ColumnKind.CODE,
        "is_terminal_event": ColumnKind.FLAG,
        **_AUDIT_COLUMNS,
    },
    repeats=True,
)

INVOICES = Extract(
    "billing",
    "billing_invoices",
    {
        "invoice_id": ColumnKind.CODE,
        "customer_id": ColumnKind.CODE,
        "invoice_date": ColumnKind.DAY,
        "billing_period_start": ColumnKind.DAY,
        "billing_period_end": ColumnKind.DAY,
        "due_date": ColumnKind.DAY,
        "payment_terms": ColumnKind.TEXT,
        "invoice_status": ColumnKind.TEXT,
        "currency": ColumnKind.CODE,
        "subtotal_local": ColumnKind.NUMBER,
        "tax_rate": ColumnKind.NUMBER,
        "tax_amount_local": ColumnKind.NUMBER,
        "total_local": ColumnKind.NUMBER,
        "subtotal_gbp": ColumnKind.NUMBER,
        "tax_amount_gbp": ColumnKind.NUMBER,
        "total_gbp": ColumnKind.NUMBER,
        **_AUDIT_COLUMNS,
    },
)

INVOICE_LINES = Extract(
    "billing",
    "billing_invoice_lines",
    {
        "invoice_line_id": ColumnKind.CODE,
        "invoice_id": ColumnKind.CODE,
        "subscription_id": ColumnKind.CODE,
        "customer_id": ColumnKind.CODE,
        "product_id": ColumnKind.CODE,
        "line_type": ColumnKind.TEXT,
        "service_period_start": ColumnKind.DAY,
        "service_period_end": ColumnKind.DAY,
        "billing_frequency": ColumnKind.TEXT,
        "quantity": ColumnKind.NUMBER,
        "unit_price_local": ColumnKind.NUMBER,
        "line_amount_local": ColumnKind.NUMBER,
        "unit_price_gbp": ColumnKind.NUMBER,
        "line_amount_gbp": ColumnKind.NUMBER,
        "currency": ColumnKind.CODE,
        "revenue_category": ColumnKind.TEXT,
        **_AUDIT_COLUMNS,
    },
)

PAYMENTS = Extract(
    "billing",
    "billing_payments",
    {
        "payment_id": ColumnKind.CODE,
        "customer_id": ColumnKind.CODE,
        "payment_date": ColumnKind.DAY,
        "payment_method": ColumnKind.TEXT,
        "payment_reference": ColumnKind.TEXT,
        "currency": ColumnKind.CODE,
        "payment_amount_local": ColumnKind.NUMBER,
        "payment_amount_gbp": ColumnKind.NUMBER,
        "payment_status": ColumnKind.TEXT,
        **_AUDIT_COLUMNS,
    },
    repeats=True,
)

ALLOCATIONS = Extract(
    "billing",
    "payment_allocations",
    {
        "allocation_id": ColumnKind.CODE,
        "payment_id": ColumnKind.CODE,
        "invoice_id": ColumnKind.CODE,
        "customer_id": ColumnKind.CODE,
        "allocation_date": ColumnKind.DAY,
        "currency": ColumnKind.CODE,
        "allocated_amount_local": ColumnKind.NUMBER,
        "allocated_amount_gbp": ColumnKind.NUMBER,
        "allocation_status": ColumnKind.TEXT,
        **_AUDIT_COLUMNS,
    },
    repeats=True,
)

LEDGER = Extract(
    "accounting",
    "gl_journal_lines",
    {
        "journal_line_id": ColumnKind.CODE,
        "journal_id": ColumnKind.CODE,
        "journal_date": ColumnKind.DAY,
        "posting_period": ColumnKind.PERIOD,
        "source_document_type": ColumnKind.TEXT,
        "source_document_id": ColumnKind.CODE,
        "customer_id": ColumnKind.CODE,
        "vendor_id": ColumnKind.CODE,
        "account_code": ColumnKind.CODE,
        "account_name": ColumnKind.TEXT,
        "account_class": ColumnKind.TEXT,
        "dc_indicator": ColumnKind.TEXT,
        "debit_local": ColumnKind.NUMBER,
        "credit_local": ColumnKind.NUMBER,
        "debit_gbp": ColumnKind.NUMBER,
        "credit_gbp": ColumnKind.NUMBER,
        "currency": ColumnKind.CODE,
        "description": ColumnKind.TEXT,
        "is_reversal": ColumnKind.FLAG,
        **_AUDIT_COLUMNS,
    },
    repeats=True,
)

VENDOR_INVOICES = Extract(
    "procurement",
    "vendor_invoices",
    {
        "vendor_invoice_id": ColumnKind.CODE,
        "vendor_id": ColumnKind.CODE,
        "vendor_name": ColumnKind.TEXT,
        "invoice_number": ColumnKind.TEXT,
        "invoice_date": ColumnKind.DAY,
        "due_date": ColumnKind.DAY,
        "posting_date": ColumnKind.DAY,
        "currency": ColumnKind.CODE,
        "subtotal_local": ColumnKind.NUMBER,
        "tax_rate": ColumnKind.NUMBER,
        "tax_amount_local": ColumnKind.NUMBER,
        "total_local": ColumnKind.NUMBER,
        "subtotal_gbp": ColumnKind.NUMBER,
        "tax_amount_gbp": ColumnKind.NUMBER,
        "total_gbp": ColumnKind.NUMBER,
        "payment_status": ColumnKind.TEXT,
        **_AUDIT_COLUMNS,
        "invoice_lines": _VENDOR_INVOICE_LINE_COLUMNS,
    },
)

VENDOR_PAYMENTS = Extract(
    "procurement",
    "vendor_payments",
    {
        "vendor_payment_id": ColumnKind.CODE,
        "vendor_invoice_id": ColumnKind.CODE,
        "vendor_id": ColumnKind.CODE,
        "vendor_name": ColumnKind.TEXT,
        "invoice_number": ColumnKind.TEXT,
        "payment_date": ColumnKind.DAY,
        "currency": ColumnKind.CODE,
        "payment_amount_local": ColumnKind.NUMBER,
        "payment_amount_gbp": ColumnKind.NUMBER,
        "payment_method": ColumnKind.TEXT,
        "payment_status": ColumnKind.TEXT,
        **_AUDIT_COLUMNS,
    },
    repeats=True,
)

EMPLOYEES = Extract(
    "hris",
    "hr_employees",
    {
        "employee_id": ColumnKind.CODE,
        "employee_name": ColumnKind.TEXT,
        "department_id": ColumnKind.CODE,
        "functional_group": ColumnKind.TEXT,
        "region_id": ColumnKind.CODE,
        "currency_code": ColumnKind.CODE,
        "seniority_level": ColumnKind.TEXT,
        "manager_employee_id": ColumnKind.CODE,
        "hire_date": ColumnKind.DAY,
        "termination_date": ColumnKind.DAY,
        "employment_status": ColumnKind.TEXT,
        "base_salary_local": ColumnKind.NUMBER,
        "base_salary_gbp": ColumnKind.NUMBER,
        "active_flag": ColumnKind.FLAG,
    },
)

BUDGET_LINES = Extract(
    "planning",
    "budget_lines",
    {
        "budget_line_id": ColumnKind.CODE,
        "budget_version_code": ColumnKind.CODE,
        "fiscal_year": ColumnKind.INTEGER,
        "posting_period": ColumnKind.PERIOD,
        "department_id": ColumnKind.CODE,
        "account_code": ColumnKind.CODE,
        "account_name": ColumnKind.TEXT,
        "account_class": ColumnKind.TEXT,
        "currency": ColumnKind.CODE,
        "budget_amount_local": ColumnKind.NUMBER,
        "budget_amount_gbp": ColumnKind.NUMBER,
        "planning_driver": ColumnKind.TEXT,
        "is_locked_flag": ColumnKind.FLAG,
        **_AUDIT_COLUMNS,
    },
)

EXTRACTS = (
    CUSTOMERS,
    SUBSCRIPTIONS,
    EVENTS,
    INVOICES,
    INVOICE_LINES,
    PAYMENTS,
    ALLOCATIONS,
    LEDGER,
    VENDOR_INVOICES,
    VENDOR_PAYMENTS,
    EMPLOYEES,
    BUDGET_LINES,
)
