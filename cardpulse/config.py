"""Business constants and report parameters.

Every report takes a :class:`ReportConfig`. It carries the reporting date
(``as_of``) and the platform's business rules: which client apps are the
partner and direct channels, which email patterns mark test accounts, which
merchants are reported and how their export slugs map to company names.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Merchant:
    """A reported merchant: its company name on loyalty schemes and its slug on exports."""

    company: str
    slug: str


# The platform's production rules: the partner bank app, the platform's own app,
# the three tester email patterns (SQL LIKE, case-sensitive) and the four
# reported merchants as (company name, export slug).
DEFAULT_PARTNER_CHANNEL = "Harbour Bank Mobile"
DEFAULT_DIRECT_CHANNEL = "Pocketline"
DEFAULT_TESTER_PATTERNS = ("%@pocketline%", "%@testpocketline%", "%@e2e.pocketline.example%")
DEFAULT_MERCHANTS = (
    Merchant("Kumori Sushi", "kumori-club"),
    Merchant("Frostel Foods", "frostel-bonus-card"),
    Merchant("Threadwick", "tw-threadwick"),
    Merchant("Dineplate", "dineplate"),
)


@dataclass(frozen=True)
class ReportConfig:
    """Parameters shared by every prepared dataset and report.

    ``as_of`` replaces "today": summaries keep rows created strictly before it,
    and the default report range is the 90 days up to it.
    """

    as_of: dt.date = dt.date(2023, 6, 15)
    partner_channel: str = DEFAULT_PARTNER_CHANNEL
    direct_channel: str = DEFAULT_DIRECT_CHANNEL
    tester_patterns: tuple[str, ...] = DEFAULT_TESTER_PATTERNS
    merchants: tuple[Merchant, ...] = DEFAULT_MERCHANTS
    active_card_status: int = 1
    exported_status: str = "EXPORTED"
    dropped_feed_type: str = "AUTH"
    # Bounds used when a caller clears the start or end of a range.
    fallback_start: dt.date = dt.date(2000, 1, 1)
    fallback_end: dt.date = dt.date(2200, 1, 1)
    default_range_days: int = 90
    currency_symbol: str = "£"
    minor_units: int = 100

    @property
    def channels(self) -> tuple[str, str]:
        """The two channels the card reports name: partner first, then direct."""
        return (self.partner_channel, self.direct_channel)

    @property
    def companies(self) -> tuple[str, ...]:
        return tuple(m.company for m in self.merchants)

    @property
    def slugs(self) -> tuple[str, ...]:
        return tuple(m.slug for m in self.merchants)

    @property
    def rules_id(self) -> str:
        """A short digest of every rule except ``as_of``, naming stored results built with them."""
        rules = replace(self, as_of=dt.date(1970, 1, 1))
        return hashlib.sha1(repr(rules).encode()).hexdigest()[:10]

    def with_as_of(self, as_of: dt.date) -> "ReportConfig":
        return replace(self, as_of=as_of)

    def default_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.default_range_days)


DEFAULT_CONFIG = ReportConfig()


# A marker meaning "use the default", distinct from None which clears a bound.
class _Default:
    _instance = None

    def __new__(cls):
        if cls._instance is None:
            cls._instance = super().__new__(cls)
        return cls._instance

    def __repr__(self) -> str:
        return "DEFAULT"


DEFAULT = _Default()


@dataclass(frozen=True)
class ReportRange:
    """A resolved inclusive date range and channel selection for a report.

    ``channels`` empty means "no channel filter" (NULL channel included).
    """

    start: dt.date
    end: dt.date
    channels: tuple[str, ...]


def resolve_range(
    config: ReportConfig,
    start=DEFAULT,
    end=DEFAULT,
    channels=DEFAULT,
) -> ReportRange:
    """Apply the dashboard's defaulting rules to caller-supplied bounds.

    Left out: start is ``as_of`` minus 90 days, end is ``as_of``, channels are
    the partner and direct channels. ``None`` clears a bound to the fallback
    dates; ``None`` channels means the default pair, an empty list means all.
    """
    if start is DEFAULT:
        start = config.default_start()
    elif start is None:
        start = config.fallback_start
    if end is DEFAULT:
        end = config.as_of
    elif end is None:
        end = config.fallback_end
    if channels is DEFAULT or channels is None:
        channels = config.channels
    return ReportRange(_as_date(start), _as_date(end), tuple(channels))


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])
