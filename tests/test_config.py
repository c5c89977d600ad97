"""Range and channel defaults of the reports."""

from __future__ import annotations

import datetime as dt

from cardpulse.config import DEFAULT_CONFIG, resolve_range


def test_defaults_are_ninety_days_and_both_channels():
    rng = resolve_range(DEFAULT_CONFIG)
    assert rng.end == DEFAULT_CONFIG.as_of
    assert rng.start == DEFAULT_CONFIG.as_of - dt.timedelta(days=90)
    assert rng.channels == (DEFAULT_CONFIG.partner_channel, DEFAULT_CONFIG.direct_channel)


def test_cleared_bounds_fall_back_and_empty_channels_mean_all():
    rng = resolve_range(DEFAULT_CONFIG, start=None, end=None, channels=[])
    assert (rng.start, rng.end, rng.channels) == (dt.date(2000, 1, 1), dt.date(2200, 1, 1), ())


def test_none_channels_mean_the_default_pair_and_strings_parse():
    rng = resolve_range(DEFAULT_CONFIG, start="2023-01-02", end=dt.datetime(2023, 2, 3, 10, 0), channels=None)
    assert (rng.start, rng.end) == (dt.date(2023, 1, 2), dt.date(2023, 2, 3))
    assert rng.channels == DEFAULT_CONFIG.channels


def test_command_line_lists_every_report():
    from cardpulse.__main__ import report_names

    names = report_names()
    assert "clean_transactions" in names and "user_lapse_risk" in names
    assert "use_config" not in names
