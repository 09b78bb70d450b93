"""Study parameters.

Every constant that defines the study area, the calendar and the thresholds of
the analysis lives here, in one frozen object, so that a job can be pointed at
another city or event by passing a different ``Study``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Box:
    """Inclusive longitude/latitude bounding box in degrees."""

    lon_min: float
    lon_max: float
    lat_min: float
    lat_max: float


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@dataclass(frozen=True)
class Study:
    """Constants of one mobility study; the defaults describe the flood study."""

    # Box used to cut the fix table to the study area.
    extract_box: Box = Box(-96.0266, -94.8285, 29.4492, 30.2409)
    extract_start: dt.date = _d("2017-08-01")
    extract_end: dt.date = _d("2017-09-30")
    # Metro and wider region boxes used to classify where devices went.
    metro_box: Box = Box(-96.04, -94.75, 29.4, 30.2)
    region_box: Box = Box(-100.18, -95.02, 29.06, 33.85)
    anonymous_id: str = "00000000-0000-0000-0000-000000000000"
    fix_window: str = "5 minutes"
    # Night homes: a fixed offset from UTC, night hours 20..23 and 0..6.
    night_offset_hours: int = -5
    night_start_hour: int = 20
    night_end_hour: int = 7
    baseline_nights: tuple[dt.date, dt.date] = (_d("2017-08-01"), _d("2017-08-16"))
    later_nights: tuple[dt.date, dt.date] = (_d("2017-08-17"), _d("2017-09-30"))
    # Resident panel, trend and impact window.
    series: tuple[dt.date, dt.date] = (_d("2017-08-01"), _d("2017-09-29"))
    resident_baseline: tuple[dt.date, dt.date] = (_d("2017-08-01"), _d("2017-08-20"))
    trend_half_width: int = 3
    impact_window: tuple[dt.date, dt.date] = (_d("2017-08-22"), _d("2017-09-05"))
    # Minimum pre-event mean residents of an analysed cell.  The published study
    # used 10 on a panel of 800,000 devices; 0 keeps every cell with residents,
    # which suits samples.  Pass 10 for a full feed.
    min_avg: float = 0.0
    min_res_share: float = 0.2
    ward_groups: int = 4
    # Names of the cell groups, from the one that gained most residents to the one that
    # lost most; or a name for each Ward label.  Then destination names by zone.
    group_order: tuple[str, ...] = ("Increasing", "Stable", "Decreasing1", "Decreasing2")
    group_names: tuple[tuple[int, str], ...] = ()
    zone_names: tuple[tuple[int, str], ...] = (
        (0, "Home"), (2, "Texas"), (3, "US"), (-1, "Inactive"))
    ungrouped_name: str = "Metro"
    # Cohort of active devices for place finding.
    cohort_first_by: dt.datetime = dt.datetime(2017, 8, 21)
    cohort_last_from: dt.datetime = dt.datetime(2017, 8, 31)
    cohort_quantile: float = 0.75
    local_zone: str = "US/Central"
    dbscan_eps: float = 0.25
    dbscan_fix_cutoff: int = 288
    dbscan_small_min_samples: int = 3
    place_types: int = 4
    kmeans_seed: int = 1987
    tracking: tuple[dt.date, dt.date] = (_d("2017-08-01"), _d("2017-10-27"))
    # Evacuation periods, in order.
    periods: tuple[tuple[str, dt.date, dt.date], ...] = (
        ("pre", _d("2017-08-01"), _d("2017-08-20")),
        ("h1", _d("2017-08-25"), _d("2017-08-30")),
        ("h2", _d("2017-08-31"), _d("2017-09-04")),
        ("post", _d("2017-09-05"), _d("2017-09-10")),
    )
    # Aid data filter.
    disaster: int = 4332
    county: str = "Harris (County)"
    state_county_fips: str = "48201"
    earth_radius_km: float = 6373.0

    def with_(self, **changes) -> "Study":
        """Copy with some parameters replaced."""
        from dataclasses import replace
        return replace(self, **changes)


DEFAULT = Study()

# Census columns of the tract extract, in the order of the extract.
CENSUS_COLUMNS = (
    "med_income", "pct_white", "pct_black", "pct_hispanic", "pct_asian",
    "pct_hu_owned", "pct_hu_vacant", "gini_coeff", "pct_flood", "pct_poverty",
    "med_age", "pct_elderly", "pct_children", "pct_no_vehicle", "pct_college",
    "pct_unemployed", "hhi_race", "hhi_income", "med_rent", "med_home_value",
    "pct_mobile_home", "pct_limited_english",
)
# Features of cells and devices: surge share, the census columns and evacuation.
FEATURES = ("pct_surge",) + CENSUS_COLUMNS
# Census features filled with their mean when missing; the others get zero.
MEAN_FILLED = ("med_income", "gini_coeff", "pct_hu_owned", "pct_unemployed",
               "med_age", "med_rent", "med_home_value", "hhi_income")
