"""Subscription event ledger: typed events, ARR movements and continuity checks between events."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.keys import coalesce_unassigned
from tallyhouse.functions.money import beyond, both, any_currency_matches, round_money
from tallyhouse.functions.sql import literal, map_lookup
from tallyhouse.operators.frames import assign
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import CUSTOMERS, EVENTS, SUBSCRIPTIONS

# Maps the billing system's event types to their reporting names.
EVENT_TYPES = {
    "new": "New",
    "renewal": "Renewal",
    "expansion": "Expansion",
    "contraction": "Contraction",
    "price_increase": "Price Increase",
    "churn": "Churn",
    "pause": "Pause",
}

# ARR waterfall columns. Losses are stored as positive amounts; renewals keep their sign.
GAIN_COLUMNS = ("new_arr", "expansion_arr", "price_increase_arr")
LOSS_COLUMNS = ("contraction_arr", "churn_arr", "pause_arr")
MOVEMENT_COLUMNS = (*GAIN_COLUMNS, *LOSS_COLUMNS, "renewal_arr")
TOTAL_ARR_GAIN = f"({' + '.join(GAIN_COLUMNS)})"
LOST = f"({' + '.join(LOSS_COLUMNS)})"
EXPLAINED_ARR_CHANGE = f"({TOTAL_ARR_GAIN} + renewal_arr - {LOST})"

HAS_SUBSCRIPTION_AND_DATE = "subscription_id IS NOT NULL AND event_date IS NOT NULL"

EVENT_AMOUNT_COLUMNS = "previous_mrr_gbp, new_mrr_gbp, mrr_delta_gbp, previous_arr_gbp, new_arr_gbp, arr_delta_gbp"
ACCOUNT_SOURCES = (
    SUBSCRIPTIONS.only("product_id, customer_segment"),
    CUSTOMERS.only("region_id"),
)

_REPORTING_TYPE = map_lookup("lower(event_type)", EVENT_TYPES)


def name_event_types(events: DataFrame) -> DataFrame:
    """Map event types to their reporting names. Unknown types become null."""
    return assign(events, event_type=_REPORTING_TYPE, is_defect="is_defect_flag")


STG_SUBSCRIPTION_EVENTS = Table(
    "typed_subscription_events",
    name_event_types,
    [EVENTS.typed()],
    columns="""event_id string, subscription_id string, customer_id string, event_sequence int, event_date date,
        event_type string, event_reason string, previous_mrr_gbp decimal(18,4), new_mrr_gbp decimal(18,4),
        mrr_delta_gbp decimal(18,4), previous_arr_gbp decimal(18,4), new_arr_gbp decimal(18,4),
        arr_delta_gbp decimal(18,4), currency string, is_terminal_event boolean, is_defect boolean,
        created_at date""",
)


def split_movements(events: DataFrame) -> DataFrame:
    """Assign each event's ARR delta to the waterfall column for its type.

    A delta with the wrong sign or an unknown type is counted only in ``net_arr``, so that it shows up
    downstream as unexplained variance instead of distorting a movement category.
    """

    def build_movement_sql(
        column: str, amount: str, sign_condition: str = "true"
    ) -> str:
        event_type = EVENT_TYPES[column.removesuffix("_arr")]
        return f"if(event_type = {literal(event_type)} AND {sign_condition}, {amount}, 0) AS {column}"

    def build_mismatch_sql(metric: str) -> str:
        return f"abs(previous_{metric}_gbp + {metric}_delta_gbp - new_{metric}_gbp) >= 0.005"

    return assign(events, event_type=_REPORTING_TYPE).selectExpr(
        "*",
        *(
            build_movement_sql(column, "arr_delta_gbp", "arr_delta_gbp > 0")
            for column in GAIN_COLUMNS
        ),
        *(
            build_movement_sql(column, "-arr_delta_gbp", "arr_delta_gbp < 0")
            for column in LOSS_COLUMNS
        ),
        build_movement_sql("renewal_arr", "arr_delta_gbp"),
        "arr_delta_gbp AS net_arr",
        "mrr_delta_gbp AS net_mrr",
        f"{build_mismatch_sql('arr')} OR {build_mismatch_sql('mrr')} AS identity_break",
    )


def join_account_attributes(
    df: DataFrame, subscriptions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join the subscription's product and segment and the customer's region, with defaults for unmatched keys."""
    contracts = subscriptions.selectExpr(
        "subscription_id", "product_id", "customer_segment", "true AS _is_known"
    )
    regions = customers.select("customer_id", "region_id")
    return assign(
        lookup(lookup(df, contracts, "subscription_id"), regions, "customer_id"),
        customer_id=coalesce_unassigned("if(region_id IS NULL, NULL, customer_id)"),
        region_id=coalesce_unassigned("region_id"),
        product_id="coalesce(product_id, 'UNKNOWN_PRODUCT')",
        customer_segment="coalesce(customer_segment, 'Unknown')",
        missing_subscription="_is_known IS NULL",
    ).drop("_is_known")


def conform_events(
    events: DataFrame, subscriptions: DataFrame, customers: DataFrame
) -> DataFrame:
    return join_account_attributes(split_movements(events), subscriptions, customers)


FCT_SUBSCRIPTION_EVENTS = Table(
    "fct_subscription_events",
    conform_events,
    [
        EVENTS.only(
            f"subscription_id, customer_id, event_sequence, event_date, event_type, {EVENT_AMOUNT_COLUMNS}"
        ),
        *ACCOUNT_SOURCES,
    ],
    key="event_id",
    columns="""event_id string, subscription_id string, customer_id string, region_id string, product_id string,
        customer_segment string, event_date date, event_sequence int, event_type string, new_arr decimal(18,4),
        expansion_arr decimal(18,4), price_increase_arr decimal(18,4), contraction_arr decimal(18,4),
        churn_arr decimal(18,4), pause_arr decimal(18,4), renewal_arr decimal(18,4), net_arr decimal(18,4),
        net_mrr decimal(18,4), missing_subscription boolean, identity_break boolean""",
)


def find_continuity_breaks(events: DataFrame) -> DataFrame:
    """Return events whose opening ARR differs from the closing ARR of the subscription's previous event."""
    order_by = ["event_date", "event_sequence", "event_id"]
    event_struct = (
        f"struct({', '.join(order_by)}, new_arr_local, new_arr_gbp, is_defect_flag)"
    )
    with_prior = with_preceding_aggregates(
        events.filter(HAS_SUBSCRIPTION_AND_DATE),
        "subscription_id",
        order_by,
        prior=("max", event_struct),
    )
    return with_prior.selectExpr(
        "event_id",
        "subscription_id",
        "prior.event_id AS prior_event_id",
        "event_date",
        *both(f"{round_money('previous_arr_* - prior.new_arr_*')} AS variance_*"),
        "NOT (is_defect_flag OR prior.is_defect_flag) AS is_clean_break",
    ).filter(any_currency_matches(beyond("variance_*")))


SUBSCRIPTION_CONTINUITY_BREAKS = Table(
    "subscription_continuity_breaks",
    find_continuity_breaks,
    [
        EVENTS.only(
            """subscription_id, event_date, event_sequence, previous_arr_local, new_arr_local,
            previous_arr_gbp, new_arr_gbp, is_defect_flag"""
        )
    ],
    key="event_id",
    columns="""event_id string, subscription_id string, prior_event_id string, event_date date,
        variance_local money, variance_gbp money, is_clean_break boolean""",
)


def stg_subscription_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all raw events safely cast to their column types, without deduplication."""
    return Warehouse(spark, source_dir).frame(STG_SUBSCRIPTION_EVENTS)


def fct_subscription_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each event's ARR delta split into waterfall movements, flagging events where previous + delta != new."""
    return Warehouse(spark, source_dir).frame(FCT_SUBSCRIPTION_EVENTS)


def subscription_continuity_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ARR discontinuities between consecutive events, flagging those not explained by a known defect."""
    return Warehouse(spark, source_dir).frame(SUBSCRIPTION_CONTINUITY_BREAKS)
