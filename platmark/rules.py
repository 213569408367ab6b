"""The business rules of a study: its states, code lists, dates and thresholds."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

# Assessor land use categories for existing or potential housing.
RESIDENTIAL_LAND_USES = (
    "Agricultural / Rural (General)",
    "Duplex (2 units, any combination)",
    "Residential (General) (Single)",
    "Residential-Vacant Land",
    "Single Family Residential",
    "Single Family Residential (Assumed)",
    "Single Family Residential w/ADU",
    "Townhouse (Residential)",
    "Triplex (3 units, any combination)",
    "Vacant Land - Unspecified Improvement",
    "Vacant Land (General)",
)

# Two-character prefixes of zoning codes that allow housing. Trailing spaces are significant.
RESIDENTIAL_ZONES = (
    "UR",
    "TR",
    "TC",
    "SZ",
    "SR",
    "SF",
    "RU",
    "RS",
    "RR",
    "RP",
    "RL",
    "RD",
    "RC",
    "RA",
    "R7",
    "R5",
    "R2",
    "R1",
    "MX",
    "MU",
    "LM",
    "LD",
    "FR",
    "ER",
    "EF",
    "EC",
    "E6",
    "E4",
    "E3",
    "E2",
    "E ",
    "AR",
    "AG",
    "AF",
    "AC",
    "A1",
    "A ",
    "A",
)

# Corrections for wrong counties in the geo table, keyed by (lowercase city name, state).
COUNTY_OVERRIDES = {
    ("ambrelow", "OR"): "Brannock",
    ("mardessa", "OR"): "Jessorin",
    ("selvenor", "OR"): "Marrowick",
}

# Maps lowercase city names in assessor data to their spelling in the geo table.
PARCEL_NAME_REPAIRS = {"val d orrin": "val d'orrin"}


@dataclass(frozen=True)
class Rules:
    """Configurable business rules for a study, for example ``Rules(min_sales=10)``."""

    states: tuple[str, ...] = ("OR", "WA", "ID", "MT")
    city_level: str = "City"
    county_overrides: Mapping[tuple[str, str], str] = field(
        default_factory=COUNTY_OVERRIDES.copy
    )
    home_city: str = "Quillhaven"

    land_uses: tuple[str, ...] = RESIDENTIAL_LAND_USES
    zones: tuple[str, ...] = RESIDENTIAL_ZONES
    parcel_name_repairs: Mapping[str, str] = field(
        default_factory=PARCEL_NAME_REPAIRS.copy
    )
    # SQL predicate on the parcel measures; the default threshold is a quarter of an acre.
    small_lot: str = "lotsizesquarefeet <= 10890"

    permits_from: date = date(2022, 8, 1)
    permits_to: date = date(2025, 8, 1)
    permit_status: str = "Approved"
    permit_class: str = "Residential"
    permit_type: str = "Single Family Residence"

    price_past: date = date(2019, 7, 31)
    price_now: date = date(2025, 7, 31)

    sales_from: date = date(2000, 1, 1)
    cancelled_status: str = "Cancelled"
    # A sale is included if its type contains one of these keywords.
    sale_types: tuple[str, ...] = ("Residential", "Regular")
    min_sales: int = 6
    performer_sales: int = 20

    # Cities to include in household profiling; None includes all cities.
    household_geoids: tuple[str, ...] | None = None
    household_name_repairs: Mapping[str, str] = field(default_factory=dict)

    test_share: float = 0.15
    seed: int = 100

    @classmethod
    def from_toml(cls, text: str) -> Rules:
        """Parse rules from a TOML string, using defaults for unspecified fields."""
        return cls().changed(tomllib.loads(text))

    def changed(self, overrides: Mapping[str, Any]) -> Rules:
        """Return a copy with ``overrides`` applied. Nest county overrides by state, then city."""
        changes = {
            name: tuple(v) if isinstance(v, list) else v
            for name, v in overrides.items()
        }
        if "county_overrides" in overrides:
            changes["county_overrides"] = {
                (city.lower(), state): county
                for state, counties in overrides["county_overrides"].items()
                for city, county in counties.items()
            }
        return replace(self, **changes)


DEFAULT_RULES = Rules()


def apply_acre_variant(rules: Rules = DEFAULT_RULES) -> Rules:
    """Return rules with two extra land uses and small lots defined as under one acre."""
    land_uses = (*rules.land_uses, "Under Construction", "Vacant Land - Exempt")
    return replace(rules, land_uses=land_uses, small_lot="lotsizeacres < 1")
