"""Household record attributes and their defaults for missing values."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

IDENTITY_COLUMNS = {"household_id": "bigint", "city": "string", "state": "string"}


@dataclass(frozen=True)
class Attribute:
    """A source column. If it has no default it is required, and a household missing it is incomplete."""

    source: str
    default: str | int | None = None
    type: str = "string"
    rename: str | None = None
    typo: tuple[str, str] | None = None

    @property
    def name(self) -> str:
        """The column name after cleaning."""
        return self.rename or self.source


# The vendor's descriptive columns in file order, with the default used for blank values.
CORE_ATTRIBUTES = (
    Attribute("dwellingtype", "Other"),
    Attribute("householdrank"),
    Attribute("numberofadults", type="double", rename="numadults"),
    Attribute("youngadultinhousehold", "FALSE"),
    Attribute("senioradultinhousehold", "FALSE"),
    Attribute("generationsinhousehold"),
    Attribute("maritalstatus", "OTHER"),
    Attribute("singleparent", "FALSE"),
    Attribute("childrenpresent", "NO"),
    Attribute("childnearhighschoolgraduation", "NO"),
    Attribute("collegegraduate", "FALSE"),
    Attribute("christianfamilies", "FALSE", typo=("TRURE", "TRUE")),
    Attribute("businessowner", "NO"),
    Attribute("soho", "NO"),
    Attribute("workingwoman", "NO"),
    Attribute("veteranpresentinhousehold", "NO"),
    Attribute("creditcarduser", "NO"),
    Attribute("mailorderdonor", "NO"),
    Attribute("mailorderbuyer", "NO"),
    Attribute("mailorderresponder", "NO"),
    Attribute("tvsatellitedish", "NO"),
    Attribute("petowner", "NO"),
    Attribute("catowner", "NO"),
    Attribute("dogowner", "NO"),
    Attribute("otherpetowner", "NO"),
    Attribute("newteendriver", "NO"),
    Attribute("newteendrivergender", "NO"),
    Attribute("boatowner", "NO"),
    Attribute("truckowner", "NO"),
    Attribute("motorcycleowner", "NO"),
    Attribute("rvowner", "NO"),
    Attribute("autobuynew", "NO"),
    Attribute("autobuyused", "NO"),
    Attribute("autobuyused5monthsorless", "NO"),
    Attribute("autobuyused6monthsormore", "NO"),
    Attribute("networth", type="double"),
    Attribute("networthrange"),
    Attribute("millionaire", "NO"),
    Attribute("unsecuredcreditcapacity", type="double"),
    Attribute("unsecuredcreditcapacityrange"),
    Attribute("discretionaryincome", type="double", rename="discincome"),
    Attribute("discretionaryincomerange"),
    Attribute("donorcapacity", type="double"),
    Attribute("donorcapacityrange"),
    Attribute("investmentpropertiesowned", 0, type="bigint"),
    Attribute("estimatedareacreditrating", "UNKNOWN", rename="estcreditrating"),
    Attribute("homevalue", type="double"),
    Attribute("homevaluerange"),
    Attribute("medianhomevalue", type="double", rename="medhomevalue"),
    Attribute("medianhomevaluerange"),
    Attribute("recenthomebuyer", "NO"),
    Attribute("recentmortgageborrower", "NO"),
    Attribute("newhomeownerflag", "FALSE"),
    Attribute("mostrecenthomepurchasedateflag", "FALSE"),
    Attribute("homeassessedvalue", "UNKNOWN"),
)

REQUIRED_ATTRIBUTES = tuple(
    attr.name for attr in CORE_ATTRIBUTES if attr.default is None
)
NUMERIC_ATTRIBUTES = tuple(
    attr.name for attr in CORE_ATTRIBUTES if attr.type != "string"
)


def resolve_attributes(columns: Iterable[str]) -> list[Attribute]:
    """Return the core attributes, followed by an interest flag for each unrecognized column.

    The vendor supplies hundreds of interest flags and leaves them blank for "no", so they are
    inferred from the table instead of being listed here.
    """
    core_columns = (
        name for attr in CORE_ATTRIBUTES for name in (attr.source, attr.name)
    )
    known_columns = {*IDENTITY_COLUMNS, *core_columns}
    interest_columns = [
        name for name in map(str.lower, columns) if name not in known_columns
    ]
    return [*CORE_ATTRIBUTES, *(Attribute(name, "FALSE") for name in interest_columns)]
