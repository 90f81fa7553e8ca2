"""Run parameters: validation and derived values."""

import datetime as dt

import pytest

from cohortcast.config import RunConfig


def test_defaults_are_valid_and_derive_target_days():
    cfg = RunConfig().validate()
    assert cfg.target_days[-1] == 270 and cfg.target_days[:-1] == cfg.checkpoints
    assert cfg.all_apps[-1] == cfg.young_app
    assert cfg.calibration_overlaps_lookback()


@pytest.mark.parametrize("bad", [
    {"checkpoints": (3, 1)},
    {"checkpoints": (1, 1, 3)},
    {"checkpoints": (0, 3)},
    {"checkpoints": (1, 270)},
    {"anchor_window": (dt.date(2021, 9, 1), dt.date(2021, 8, 1))},
    {"calibration_window": (dt.date(2022, 8, 1), dt.date(2022, 8, 1))},
])
def test_invalid_parameters_are_rejected(bad):
    with pytest.raises(ValueError):
        RunConfig(**bad).validate()


def test_a_run_before_the_calibration_window_has_no_young_fit():
    assert not RunConfig(as_of=dt.date(2022, 8, 1)).calibration_overlaps_lookback()


def test_with_as_of_changes_only_the_date():
    a = RunConfig()
    b = a.with_as_of(dt.date(2022, 10, 3))
    assert b.as_of == dt.date(2022, 10, 3) and b.checkpoints == a.checkpoints and b.horizon == a.horizon
