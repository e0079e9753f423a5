"""Reporting dates that determine whether a period is open or closed, and actual or planned."""

from dataclasses import dataclass
from datetime import date

from tallyhouse.functions.sql import between, literal


@dataclass(frozen=True)
class Calendar:
    """Reporting dates for one run. Jobs use these instead of the system clock to compute figures."""

    extract_date: date = date(2026, 6, 3)
    """The date the extracts were taken. Open items are aged as of this date."""

    cutover_month: date = date(2026, 3, 1)
    """The last month whose actuals replace the plan in forecasts."""

    billing_start: date = date(2023, 1, 1)
    """The first month included in billing and ageing."""

    workforce_start: date = date(2022, 1, 1)
    """The first month of headcount history."""

    first_day: date = date(2018, 1, 1)
    """The start of the date dimension. Subscription events outside its range are reported as data entry errors."""

    training_half_years: int | None = None
    """The training window for the prediction models, in half-years. Defaults to all available history."""

    @property
    def last_day(self) -> date:
        """The end of the date dimension: 31 December of the year after the extract, or of 2027 if that is later."""
        return date(max(self.extract_date.year + 1, 2027), 12, 31)

    @property
    def current_month(self) -> date:
        return self.extract_date.replace(day=1)

    @property
    def year_start(self) -> date:
        return date(self.extract_date.year, 1, 1)

    @property
    def year_end(self) -> date:
        return date(self.extract_date.year, 12, 31)

    @property
    def final_month(self) -> date:
        return self.year_end.replace(day=1)

    @property
    def prior_year_end(self) -> date:
        return date(self.extract_date.year - 1, 12, 31)

    @property
    def approved_budget(self) -> str:
        """The version code of the year's board-approved operating plan."""
        return f"AOP_FY{self.extract_date.year}_BOARD_APPROVED"

    def in_year(self, date_col: str = "month") -> str:
        """Return a SQL predicate that is true when ``date_col`` falls in the reporting year."""
        return between(date_col, self.year_start, self.year_end)

    def period_status(self, month_col: str = "month") -> str:
        """Return a SQL expression that yields 'Actual' through the extract month and 'Scheduled' after it."""
        return (
            f"if({month_col} <= {literal(self.current_month)}, 'Actual', 'Scheduled')"
        )
