"""Run parameters.

One frozen object carries every tunable of the jobs.  Each job takes an
explicit ``as_of`` instead of reading the wall clock, so a rerun on the same
input gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Settings:
    as_of: dt.datetime = dt.datetime(2025, 1, 1)
    # history windows
    days_back: int = 365
    # inventory policy
    ordering_cost: float = 50.0
    holding_rate: float = 0.25
    stockout_multiplier: float = 2.0
    price_markup: float = 1.5
    default_lead_time: int = 7
    service_level_floor: float = 0.80
    service_level_cap: float = 0.99
    default_service_level: float = 0.95
    include_zero_days: bool = False
    # replenishment
    auto_reorder: bool = True
    min_order_quantity: int = 1
    max_order_quantity: int = 10_000
    # forecasting
    forecast_horizon: int = 90
    min_training_rows: int = 100
    confidence: float = 0.95
    model_weights: tuple = (("additive", 0.4), ("sequence", 0.3), ("forest", 0.3))
    # forecast housekeeping
    forecast_days_ahead: int = 30
    forecast_days_old: int = 90
    model_max_age_days: int = 7

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()


DEFAULT = Settings()

OPEN_ORDER_STATUSES = ("pending", "sent", "confirmed")
