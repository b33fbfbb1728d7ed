"""Run parameters of a forecast-driver build.

Every value the pipeline needs is a field of one frozen object, so a run is
reproducible: nothing reads the wall clock, and a backtest is the same code
with a different ``scope``.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

LIVE = "forecast"
BACKTEST = "backtest"


@dataclasses.dataclass(frozen=True)
class ForecastConfig:
    # "forecast" builds the live table; any other value builds a backtest.
    scope: str = LIVE
    # The date the build runs as of; decides which history months are reported.
    today: dt.date = dt.date(2027, 1, 18)
    # Actuals of a month are known from this day of the following month.
    actuals_day: int = 16
    # Months ahead that openings, closings and projects count as known.
    opening_vision: int = 12
    closing_vision: int = 12
    reinvestment_vision: int = 12
    # Horizon length every location is forecast for.
    months_predict: int = 120
    # Annual inflation: near-term rate by scope, long-run rate, and the ramp between.
    near_term_rate_live: float = 1.01
    near_term_rate_backtest: float = 1.05222
    long_run_rate: float = 1.025
    inflation_start: dt.date = dt.date(2025, 5, 1)
    ramp_start: dt.date = dt.date(2026, 1, 1)
    ramp_months: int = 12
    # The July 2024 price change: effective date, months before further increases,
    # and days of notice before it takes effect.
    price_change_date: dt.date = dt.date(2024, 7, 1)
    price_hold_months: int = 5
    price_notice_days: int = 90
    # Locations of this type have their selling days capped by their own history.
    capped_type: str = "OCL"
    history_months: int = 12
    # Checks: an inflation factor above this stops the run.
    max_inflation_factor: float = 10.0
    # Age bands in years, left-closed: [0,1) '<1', [1,5) '1-5', ..., [50,100) '50+'.
    age_breaks: tuple = (0, 1, 5, 10, 15, 20, 30, 50, 100)
    age_labels: tuple = ("<1", "1-5", "5-10", "10-15", "15-20", "20-30", "30-50", "50+")
    # Location numbers are left-padded with zeros to this width.
    key_width: int = 5
    # Dates standing for "no opening known" and "no closing planned".
    open_sentinel: dt.date = dt.date(1900, 1, 1)
    close_sentinel: dt.date = dt.date(2200, 1, 1)

    @property
    def is_live(self) -> bool:
        return self.scope == LIVE

    @property
    def near_term_rate(self) -> float:
        return self.near_term_rate_live if self.is_live else self.near_term_rate_backtest

    @property
    def price_known_date(self) -> dt.date:
        """The day the price change is announced (notice days before it applies)."""
        return self.price_change_date - dt.timedelta(days=self.price_notice_days)

    @property
    def price_visible_date(self) -> dt.date:
        """The day the change month's actuals are reported."""
        first_next = _add_months(self.price_change_date.replace(day=1), 1)
        return first_next + dt.timedelta(days=self.actuals_day - 1)

    @property
    def price_release_month(self) -> dt.date:
        """Month from which further inflation may apply after the price change."""
        return _add_months(self.price_change_date.replace(day=1), self.price_hold_months)

    def backtest(self) -> "ForecastConfig":
        return dataclasses.replace(self, scope=BACKTEST)

    def live(self) -> "ForecastConfig":
        return dataclasses.replace(self, scope=LIVE)


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    return d.replace(year=d.year + y, month=m + 1)


DEFAULT = ForecastConfig()
