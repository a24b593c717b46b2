"""Report parameters.

Every date, list and threshold a report uses lives here as a frozen dataclass
with the production defaults, so one report run is fully described by its
config.  Reports never read the clock: the refresh time ``as_of`` is passed in
and holds UTC.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

DEFAULT_AS_OF = dt.datetime(2025, 7, 30, 12, 0, 0)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic that clips to the month's last day, as SQL does."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


def utc_date(as_of: dt.datetime) -> dt.date:
    return as_of.date()


def two_year_horizon(as_of: dt.datetime) -> dt.date:
    """First day of the rolling two-year window the daily feeds read."""
    return add_months(utc_date(as_of), -24)


def refresh_stamp(as_of: dt.datetime, hours: int = 7) -> dt.datetime:
    """The refresh time shown on dashboards: ``as_of`` less a fixed offset."""
    return as_of - dt.timedelta(hours=hours)


@dataclass(frozen=True)
class ReturnsConfig:
    """Return-then-repurchase analysis of online orders returned in stores."""

    start: dt.date = dt.date(2024, 5, 29)
    end: dt.date = dt.date(2025, 5, 29)
    excluded_location: str = "Distribution Center"
    window_days: int = 15


# Price-test markets: euro-area countries, then the two standalone markets.
PRICE_TEST_COUNTRIES: tuple[str, ...] = (
    "Austria", "Belgium", "Croatia", "Cyprus", "Estonia", "Finland", "France",
    "Germany", "Greece", "Italy", "Latvia", "Lithuania", "Luxembourg", "Malta",
    "Netherlands", "Portugal", "Slovakia", "Slovenia", "Spain",
    "South Korea", "United States",
)


@dataclass(frozen=True)
class PriceTestConfig:
    as_of: dt.datetime = DEFAULT_AS_OF
    launch: dt.date = dt.date(2025, 4, 10)
    end: dt.date = dt.date(2025, 4, 25)
    pre_weeks: int = 6
    countries: tuple[str, ...] = PRICE_TEST_COUNTRIES
    standalone: tuple[str, ...] = ("United States", "South Korea")
    other_group: str = "EU"
    excluded_sources: tuple[str, ...] = ("retail", "shopify_draft_order")
    # The market whose prices did not change, against which the test groups are read.
    control_group: str = "United States"


# Holdout market areas (DMA names) of the media experiment, as the experiment lists them.
HOLDOUT_MARKETS: tuple[str, ...] = (
    "HARTFORD & NEW HAVEN", "DETROIT", "NEW YORK", "HOUSTON", "PHILADELPHIA",
    "NEW ORLEANS", "SANTABARBRA - SANMAR - SANLUOB", "NASHVILLE", "COLUMBUS, OH",
    "ALEXANDRIA, LA", "EUREKA", "VICTORIA", "GREAT FALLS", "WATERTOWN", "SAN ANGELO",
    "MERIDIAN", "JOPLIN - PITTSBURG", "WAUSAU - RHINELANDER", "ROCKFORD", "ALBANY, GA",
    "HATTIESBURG - LAUREL", "MONTGOMERY (SELMA)", "LAFAYETTE, LA", "BEAUMONT - PORT ARTHUR",
    "CORPUS CHRISTI", "SPRINGFIELD, MO", "DAVENPORT - R. ISLAND - MOLINE",
    "COLUMBIA - JEFFERSON CITY", "GAINESVILLE", "DAYTON", "SOUTH BEND - ELKHART", "LUBBOCK",
    "FLINT - SAGINAW - BAY CITY", "TULSA", "LITTLE ROCK - PINE BLUFF", "MADISON",
    "RICHMOND - PETERSBURG", "BIRMINGHAM (ANN & TUSC)", "ALBUQUERQUE - SANTA FE",
    "FT. MYERS - NAPLES",
)


@dataclass(frozen=True)
class HoldoutConfig:
    """Geo holdout experiment: test windows, pre-test windows and the market list."""

    as_of: dt.datetime = DEFAULT_AS_OF
    markets: tuple[str, ...] = HOLDOUT_MARKETS
    current_fiscal_year: int = 2025
    shift_days: int = 364
    test_start: dt.date = dt.date(2025, 6, 3)
    prior_test: tuple[dt.date, dt.date] = (dt.date(2024, 6, 4), dt.date(2024, 8, 4))
    digital_pre_test: tuple[tuple[dt.date, dt.date], ...] = (
        (dt.date(2025, 5, 3), dt.date(2025, 6, 1)),
        (dt.date(2024, 5, 4), dt.date(2024, 6, 2)),
    )
    retail_pre_test: tuple[tuple[dt.date, dt.date], ...] = (
        (dt.date(2025, 5, 4), dt.date(2025, 6, 2)),
        (dt.date(2024, 5, 5), dt.date(2024, 6, 3)),
    )
    # Day that stands for the pre-test baseline in the current and prior year.
    baseline_day: dt.date = dt.date(2025, 6, 1)
    prior_baseline_day: dt.date = dt.date(2024, 6, 1)
    divisor: int = 29
    new_customers_after: dt.date = dt.date(2024, 1, 1)
    domestic_country: str = "us"
    store_countries: tuple[str, ...] = ("US", "United States")
    miami_city: str = "Miami"
    focus_store_regions: tuple[str, ...] = ("NYC", "Miami")
    focus_control_region: str = "LA"
    focus_markets: tuple[str, ...] = ("NEW YORK", "LOS ANGELES", "MIAMI - FT. LAUDERDALE")


# Stylist cohort tags, in priority order.
STYLIST_TAGS: tuple[str, ...] = (
    "#northstyle", "#southstyle", "#eaststyle", "#weststyle", "#formerstyle",
)


@dataclass(frozen=True)
class ClientsConfig:
    as_of: dt.datetime = DEFAULT_AS_OF
    tags: tuple[str, ...] = STYLIST_TAGS
    local_tz: str = "America/Los_Angeles"
    months: int = 12
    lookback_years: int = 3
    tier_bounds: tuple[int, int, int] = (5000, 7000, 10000)
    # Complete months reported by the tier migration, ending before the cut-off's month.
    migration_months: int = 12

    @property
    def cutoff(self) -> dt.date:
        """Last processed day counted: two days before the UTC date of ``as_of``."""
        return utc_date(self.as_of) - dt.timedelta(days=2)

    @property
    def l12m_start(self) -> dt.date:
        return add_months(self.cutoff, -self.months)

    @property
    def migration_report_months(self) -> list[dt.date]:
        """First days of the reported months: the last complete months up to the cut-off, ascending."""
        cut = self.cutoff
        next_day = cut + dt.timedelta(days=1)
        last = cut.replace(day=1) if next_day.day == 1 else add_months(cut.replace(day=1), -1)
        return [add_months(last, -k) for k in range(self.migration_months - 1, -1, -1)]

    @property
    def address_start(self) -> dt.date:
        return add_months(utc_date(self.as_of) - dt.timedelta(days=1), -12 * self.lookback_years)
