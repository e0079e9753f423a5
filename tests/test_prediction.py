import shutil
from bisect import bisect_left, bisect_right
from pathlib import Path
from statistics import fmean

import duckdb
import pytest

from tallyhouse.periods import Calendar
from tallyhouse.prediction.churn import (
    CHURN_BACK_TEST,
    CHURN_OBSERVATIONS,
    churn_risk_model,
)
from tallyhouse.prediction.late_payment import (
    INVOICE_OBSERVATIONS,
    LATE_PAYMENT_BACK_TEST,
    late_payment_model,
)
from tallyhouse.sources.extracts import EXTRACTS
from tallyhouse.sources.store import TableStore
from tests.support import (
    DuckDBReference,
    assert_same_rows,
    records,
    collect_dicts,
    sample_dir,
    collect_sorted_tuples,
)

CHURN_OUTCOMES_SQL = """
    SELECT subscription_id, active_arr, EXISTS (
        SELECT 1 FROM clean_subscription_events e WHERE e.subscription_id = s.subscription_id
            AND lower(event_type) = 'churn' AND event_date BETWEEN DATE '2025-12-01' AND DATE '2026-05-31') AS churned
    FROM fct_subscription_monthly_states s WHERE is_active AND month = DATE '2025-11-01'"""

LATE_PAYMENT_OUTCOMES_SQL = """
    SELECT invoice_id, customer_id, total_gbp, total_gbp - 0.01 > (
        SELECT coalesce(sum(allocated_amount_gbp), 0) FROM clean_payment_allocations a
        WHERE a.invoice_id = i.invoice_id AND allocation_date <= due_date + 7) AS paid_late
    FROM clean_billing_invoices i
    WHERE NOT is_defect_flag AND total_gbp > 0 AND year(invoice_date) = 2026 AND due_date <= DATE '2026-05-27'"""


def roc_area(predictions: list[tuple[float, bool]]) -> float:
    negative_scores = sorted(
        probability for probability, label in predictions if not label
    )
    positive_scores = (probability for probability, label in predictions if label)
    return fmean(
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score))
        / 2
        / len(negative_scores)
        for score in positive_scores
    )


@pytest.mark.parametrize(
    ("model", "back_test", "columns", "least_area", "calibration"),
    [
        (churn_risk_model, CHURN_BACK_TEST, "churn_probability churned", 0.62, 0.03),
        (
            late_payment_model,
            LATE_PAYMENT_BACK_TEST,
            "late_probability paid_late",
            0.70,
            0.05,
        ),
    ],
)
def test_models_meet_auc_and_calibration_thresholds_on_holdout(
    spark, tmp_path, model, back_test, columns, least_area, calibration
):
    predictions = collect_sorted_tuples(
        model(spark, sample_dir("sf0.1"), str(tmp_path)), columns
    )
    metrics = TableStore(spark, str(tmp_path)).read(back_test.name).first()
    assert metrics.row_count == len(predictions) >= 2000
    assert metrics.roc_area == pytest.approx(roc_area(predictions), abs=0.001)
    assert roc_area(predictions) >= least_area
    assert (
        abs(fmean(probability - label for probability, label in predictions))
        <= calibration
    )


@pytest.mark.parametrize("source", ["messy_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("model", "probability", "outcomes"),
    [
        (churn_risk_model, "churn_probability", CHURN_OUTCOMES_SQL),
        (late_payment_model, "late_probability", LATE_PAYMENT_OUTCOMES_SQL),
    ],
    ids=["churn", "late payment"],
)
def test_models_score_all_eligible_rows(
    spark, request, source, model, probability, outcomes
):
    source_dir = request.getfixturevalue(source)
    predictions = collect_dicts(model(spark, source_dir))
    assert all(0 < row.pop(probability) < 1 for row in predictions)
    required_tables = (
        "fct_subscription_monthly_states",
        "clean_billing_invoices",
        "clean_payment_allocations",
    )
    assert_same_rows(
        predictions, DuckDBReference(source_dir).query(outcomes, *required_tables)
    )


@pytest.mark.parametrize(
    ("model", "columns", "extract", "is_later"),
    [
        (
            churn_risk_model,
            "subscription_id churn_probability",
            "subscription_events",
            "event_date ~ ' *(2026|2025-12)-.*'",
        ),
        (
            late_payment_model,
            "invoice_id late_probability",
            "payment_allocations",
            "allocation_date ~ ' *2026-.*'",
        ),
    ],
    ids=["churn", "late payment"],
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, tmp_path, model, columns, extract, is_later
):
    source_dir = Path(sample_dir("sf0.01"))
    for source_extract in EXTRACTS:
        shutil.copyfile(
            source_dir / f"{source_extract.name}.parquet",
            tmp_path / f"{source_extract.name}.parquet",
        )
    pre_cutoff_rows = duckdb.sql(
        f"SELECT * FROM '{source_dir}/{extract}.parquet' WHERE ({is_later}) IS NOT TRUE"
    )
    pre_cutoff_rows.write_parquet(str(tmp_path / f"{extract}.parquet"))
    assert collect_sorted_tuples(
        model(spark, str(tmp_path)), columns
    ) == collect_sorted_tuples(model(spark, str(source_dir)), columns)


@pytest.mark.parametrize(("half_years", "oldest"), [(None, 12), (3, 3)])
def test_training_uses_full_history_unless_window_is_configured(
    warehouse_of, half_years, oldest
):
    warehouse = warehouse_of(
        subscription_events=records(
            "event_id subscription_id event_date arr_delta_*",
            ("E1", "S1", "2019-11-30", "1"),
        ),
        billing_invoices=records(
            "invoice_id invoice_date due_date total_*",
            ("I1", "2020-01-05", "2020-02-04", "10"),
            ("I2", "2024-07-05", "2024-08-04", "10"),
        ),
    )
    warehouse.calendar = Calendar(training_half_years=half_years)
    subscriptions_df, invoices_df = warehouse.frames(
        CHURN_OBSERVATIONS, INVOICE_OBSERVATIONS
    )
    assert collect_sorted_tuples(subscriptions_df, "horizons_back") == [
        (offset,) for offset in range(oldest + 1)
    ]
    assert collect_sorted_tuples(invoices_df, "half")[0] == (-oldest,)
