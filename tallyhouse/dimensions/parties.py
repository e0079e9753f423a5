"""Customer, vendor and employee dimensions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.keys import UNASSIGNED, hash_key
from tallyhouse.functions.sql import map_lookup
from tallyhouse.operators.frames import assign, aggregate_by, append_constant_row
from tallyhouse.operators.joins import with_row_counts
from tallyhouse.payables.ageing import FCT_AP_AGEING_SNAPSHOT
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import (
    CUSTOMERS,
    INVOICE_LINES,
    INVOICES,
    PAYMENTS,
    SUBSCRIPTIONS,
    VENDOR_INVOICES,
    VENDOR_PAYMENTS,
)
from tallyhouse.sources.masters import VENDOR_MASTER
from tallyhouse.workforce.headcount import EMPLOYMENT_SPELLS

# Sort order of customer segments in reports. Unlisted segments sort last.
SEGMENT_SORT_ORDER = {"Enterprise": 10, "Mid-Market": 20, "SMB": 30}


def describe_customers(
    customers: DataFrame,
    subscriptions: DataFrame,
    invoices: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Build the customer dimension from the customer master. Ids found only in transactions are excluded."""
    sources = {
        "subscription_rows": subscriptions,
        "invoice_rows": invoices,
        "invoice_line_rows": lines,
        "payment_rows": payments,
    }
    enriched_df = assign(
        with_row_counts(customers, "customer_id", **sources),
        industry="coalesce(industry, 'Unknown')",
        segment_sort=map_lookup("customer_segment", SEGMENT_SORT_ORDER, 99),
    )
    return append_constant_row(
        enriched_df,
        customer_id=UNASSIGNED,
        region_id=UNASSIGNED,
        customer_name="Unassigned Customer",
        customer_segment="Unassigned",
        customer_status="Unassigned",
        industry="Unassigned",
        segment_sort=-1,
        **dict.fromkeys(sources, 0),
    ).selectExpr(
        "*",
        f"{hash_key('customer_id')} AS customer_hk",
        f"{hash_key('region_id')} AS region_hk",
        f"{' + '.join(sources)} > 0 AS has_activity",
    )


DIM_CUSTOMER = Table(
    "dim_customer",
    describe_customers,
    [
        CUSTOMERS.only(
            "customer_name, customer_segment, customer_status, industry, region_id"
        ),
        *(
            extract.only("customer_id")
            for extract in (SUBSCRIPTIONS, INVOICES, INVOICE_LINES, PAYMENTS)
        ),
    ],
    key="customer_id",
    columns="""customer_id string, customer_hk string, customer_name string, customer_segment string,
        customer_status string, industry string, region_id string, region_hk string, segment_sort int,
        subscription_rows bigint, invoice_rows bigint, invoice_line_rows bigint, payment_rows bigint,
        has_activity boolean""",
)


def gather_vendors(invoices: DataFrame) -> DataFrame:
    """Derive one row per vendor from invoices, using the vendor's most frequent non-null name."""
    assigned_invoices_df = invoices.filter(f"vendor_id <> '{UNASSIGNED}'")
    return aggregate_by(
        aggregate_by(
            assigned_invoices_df, "vendor_id, vendor_name", "count(*) AS uses"
        ),
        "vendor_id",
        "min_by(vendor_name, struct(-uses, vendor_name)) FILTER (WHERE vendor_name IS NOT NULL) AS vendor_name",
    )


VENDORS = Table(
    "vendors",
    gather_vendors,
    [VENDOR_INVOICES.only("vendor_id, vendor_name")],
    key="vendor_id",
    stands_in_for=VENDOR_MASTER,
)


def describe_vendors(
    vendors: DataFrame, invoices: DataFrame, payments: DataFrame, ageing: DataFrame
) -> DataFrame:
    """Add each vendor's row count in every payables source. Vendors found only in payments are excluded."""
    lines = invoices.selectExpr("vendor_id", "explode(invoice_lines)")
    sources = {
        "invoice_rows": invoices,
        "line_rows": lines,
        "payment_rows": payments,
        "ageing_rows": ageing,
    }
    return append_constant_row(
        with_row_counts(vendors, "vendor_id", **sources),
        vendor_id=UNASSIGNED,
        vendor_name="Unassigned Vendor",
        **dict.fromkeys(sources, 0),
    ).selectExpr("*", f"{hash_key('vendor_id')} AS vendor_hk")


DIM_VENDOR = Table(
    "dim_vendor",
    describe_vendors,
    [
        VENDORS,
        VENDOR_INVOICES.only("vendor_id, invoice_lines.account_code"),
        VENDOR_PAYMENTS.only("vendor_id"),
        FCT_AP_AGEING_SNAPSHOT,
    ],
    key="vendor_id",
    columns="""vendor_id string, vendor_hk string, vendor_name string, invoice_rows bigint, line_rows bigint,
        payment_rows bigint, ageing_rows bigint""",
)


def describe_employees(spells: DataFrame) -> DataFrame:
    """Build the employee dimension with hash keys and status flags.

    ``is_ghost`` marks employees who have a termination date but are still flagged active. ``manager_hk`` is not
    guaranteed to reference an existing employee.
    """
    employees_df = append_constant_row(
        spells,
        employee_id=UNASSIGNED,
        employee_name="Unassigned Employee",
        active_flag=False,
        months_employed=0,
    )
    return employees_df.selectExpr(
        "*",
        f"{hash_key('employee_id')} AS employee_hk",
        f"{hash_key('department_id')} AS department_hk",
        f"{hash_key('region_id')} AS region_hk",
        f"{hash_key('manager_employee_id')} AS manager_hk",
        "employment_status <=> 'Active' AND active_flag AS is_active",
        "employment_status <=> 'Terminated' OR termination_date IS NOT NULL AS is_terminated",
        "termination_date IS NOT NULL AND active_flag AS is_ghost",
        "months_employed AS snapshot_rows",
    )


DIM_EMPLOYEE = Table(
    "dim_employee",
    describe_employees,
    [EMPLOYMENT_SPELLS],
    key="employee_id",
    columns="""employee_id string, employee_hk string, department_hk string, region_hk string, manager_hk string,
        employee_name string, hire_date date, termination_date date, is_active boolean, is_terminated boolean,
        is_ghost boolean, snapshot_rows bigint""",
)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer master with each customer's row count in every billing source."""
    return Warehouse(spark, source_dir).frame(DIM_CUSTOMER)


def dim_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return vendors with their invoice, line, payment and open item counts."""
    return Warehouse(spark, source_dir).frame(DIM_VENDOR)


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return employees with manager, department and region keys, status flags and months employed."""
    return Warehouse(spark, source_dir).frame(DIM_EMPLOYEE)
