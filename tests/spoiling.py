"""Create a deliberately corrupted copy of the input tables. All injected values are synthetic."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import TABLES

NON_NULL_COLUMNS = {
    "geoid",
    "parcel_id",
    "permit_id",
    "household_id",
    "sale_id",
    "loaded_at",
    "file_id",
    "file_name",
    "delivered_at",
    "content",
}
UNIQUE_KEY_TABLES = {"geo", "households", "sale_files", "large_builders"}

EDGE_CASE_DOUBLES = (math.nan, math.inf, -math.inf, 0.0, -0.0, -2.5, 0.5)

EDGE_CASE_VALUES = {
    "parcels": {
        "zoning": ("", "-", "a", "A-", "-R-1", "E "),
        "city": ("", "VAL D ORRIN"),
    },
    "demographics": {
        "mfi": (1e30, 70_000.5),
        "housingunits": (0,),
        "population2010": (0,),
    },
    "home_prices": {"geoid_sk": ("geoId/geoId/0420020", "0420020", "")},
    "home_sales": {
        "closed_date": (
            "",
            "2020-1-5",
            "2020-01-05T10:00:00",
            "2020-01-05 24:00:00",
            "02/30/2020",
            "01/05/2020",
            " 2020-01-05",
            "2020-01-05\n",
            "0000-01-01",
            "1500-03-01",
            "1/5/20",
        ),
        "city": ("", " ", "\N{EM SPACE}Quillhaven\N{NARROW NO-BREAK SPACE}"),
    },
    "households": {
        "dwellingtype": (
            "detached",
            "DETACHED",
            "",
            'a "b", c',
            "it's `x`",
            "${x}\\",
            "a\nb",
            "ñ",
        ),
        "gardening": ("true", "FALSE"),
        "christianfamilies": ("TRURE TRURE",),
    },
}

# About a third of each table's rows get these values, to simulate data skew.
HOT_KEYS = {
    "parcels": {"city": "QUILLHAVEN", "stateorprovince": "OR"},
    "permits": {"city_geoid": "0420020", "builder": "Owner"},
    "households": {"city": "Quillhaven", "state": "OR"},
    "home_sales": {"sale_id": 7},
}


def write_corrupted_copy(source_dir: Path, target_dir: Path) -> None:
    """Copy every table, injecting bad data but never nulling row keys or timestamps."""
    for table_name in TABLES:
        original = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = original.to_pylist()
        rng = random.Random(table_name)
        if table_name not in UNIQUE_KEY_TABLES:
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 4)]
        if table_name != "large_builders":
            for row in rows:
                _corrupt_row(table_name, row, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema),
            target_dir / f"{table_name}.parquet",
        )


def _corrupt_row(table_name: str, row: dict, rng: random.Random) -> None:
    if rng.random() < 1 / 3:
        row.update(HOT_KEYS.get(table_name, {}))
    for column, value in row.items():
        draw = rng.random()
        if draw < 0.02 and column not in NON_NULL_COLUMNS:
            row[column] = None
        elif draw < 0.05 and isinstance(value, float):
            row[column] = rng.choice(EDGE_CASE_DOUBLES)
        elif draw < 0.12 and column in EDGE_CASE_VALUES.get(table_name, {}):
            row[column] = rng.choice(EDGE_CASE_VALUES[table_name][column])
