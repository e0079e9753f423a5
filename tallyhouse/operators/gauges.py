"""Collect DataFrame metrics during an existing action to avoid an extra scan."""

from collections.abc import Hashable, Mapping
from threading import Thread

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Timeout for observed metrics. They arrive in a listener event, which an overloaded Spark driver may drop.
PATIENCE_SECONDS = 120


class ObservedMetrics:
    """Aggregate metrics computed by the first job that consumes all of ``rows``. DISTINCT and FILTER are unsupported.

    Spark counts each task in a job's final stage once. An earlier stage may be retried after an executor is lost,
    and is then double-counted. Observe metrics after the last shuffle, or verify the count separately.
    """

    def __init__(self, rows: DataFrame, measures: Mapping[Hashable, str]) -> None:
        self._names = list(measures)
        self._observation = Observation()
        self._ungauged = rows
        self._readings = f"struct({', '.join(measures.values())}) AS readings"
        self.rows = (
            rows.observe(self._observation, F.expr(self._readings))
            if measures
            else rows
        )

    def read(self) -> dict:
        """Return the metric values after the job finishes, recomputing the DataFrame if the observation times out."""
        if not self._names:
            return {}
        observed = {}
        fetch_thread = Thread(
            target=lambda: observed.update(self._observation.get), daemon=True
        )
        fetch_thread.start()
        fetch_thread.join(PATIENCE_SECONDS)
        values = (
            observed.get("readings")
            or self._ungauged.selectExpr(self._readings).first().readings
        )
        return dict(zip(self._names, values, strict=True))
