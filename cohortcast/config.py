"""Run parameters.

Every constant of the forecasting job is a field here, so a run is fully
described by one ``RunConfig`` value.  Operators never read the clock: the
run date ``as_of`` is always passed in.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class RunConfig:
    # Day of the run.  Data on or after this date is treated as not yet known.
    as_of: dt.date = dt.date(2022, 11, 1)
    # Ages (days since install) at which growth multipliers are learned.
    checkpoints: tuple[int, ...] = (1, 3, 7, 14, 30, 60, 90, 120, 150, 180)
    # Break-even horizon: the age by which a campaign should earn back its cost.
    horizon: int = 270
    # Apps with enough history to learn multipliers directly.
    mature_apps: tuple[str, ...] = ("hexa_blocks", "card_solo")
    # App too young to reach the horizon; its curves are completed by decay.
    young_app: str = "tile_trio"
    platforms: tuple[str, ...] = ("ios", "android")
    organic_label: str = "Organic"
    # First install date used for mature curves and cohort sizes (inclusive).
    history_start: dt.date = dt.date(2021, 4, 1)
    # Young-app installs newer than as_of minus this many days (exclusive).
    young_lookback: int = 274
    # Campaign cohorts installed on or after as_of minus this many days.
    # None disables the window.
    campaign_lookback: int | None = 185
    # Daily cohorts need strictly more installs than this to be used.
    min_installs: int = 50
    # Half-open install-week windows [start, end).
    calibration_window: tuple[dt.date, dt.date] = (dt.date(2022, 8, 1), dt.date(2022, 9, 1))
    anchor_window: tuple[dt.date, dt.date] = (dt.date(2021, 8, 1), dt.date(2021, 9, 1))
    # Number of leading increment ratios skipped when fitting the decay rate.
    decay_start: int = 20
    # Year whose install weeks supply the targets of recent campaigns.
    reference_year: int = 2021
    # Report writes: rows per output file.
    batch_rows: int = 10_000
    # Dimension columns that identify a campaign cohort in the report.
    campaign_keys: tuple[str, ...] = field(
        default=(
            "install_date", "install_week", "app_name", "platform", "tier", "source",
            "campaign", "network_group", "campaign_type", "cost", "installs",
        )
    )

    @property
    def all_apps(self) -> tuple[str, ...]:
        return tuple(self.mature_apps) + (self.young_app,)

    @property
    def target_days(self) -> tuple[int, ...]:
        """Checkpoints plus the horizon."""
        return tuple(self.checkpoints) + (self.horizon,)

    def with_as_of(self, as_of: dt.date) -> "RunConfig":
        return replace(self, as_of=as_of)

    def calibration_overlaps_lookback(self) -> bool:
        """Whether any calibration week can hold young-app installs.

        When it cannot (for example a run dated before the calibration
        window), the decay rate is NULL and so are the young app's targets.
        """
        cal_lo, cal_hi = self.calibration_window
        young_first = self.as_of - dt.timedelta(days=self.young_lookback - 1)
        return cal_hi > young_first - dt.timedelta(days=6) and cal_lo < self.as_of

    def validate(self) -> "RunConfig":
        if list(self.checkpoints) != sorted(set(self.checkpoints)):
            raise ValueError("checkpoints must be strictly increasing")
        if self.checkpoints and (self.checkpoints[0] < 1 or self.checkpoints[-1] >= self.horizon):
            raise ValueError("checkpoints must lie in 1 .. horizon - 1")
        for name in ("calibration_window", "anchor_window"):
            lo, hi = getattr(self, name)
            if not lo < hi:
                raise ValueError(f"{name} must be a non-empty half-open range")
        return self


DEFAULT = RunConfig()
