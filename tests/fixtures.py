"""A twelve-row warehouse that crosses a year end, small enough to check by hand.

All names, ids and values are made up for the tests. Two areas (Alder,
Birch-Vale) have census rows; a third listing area (Nowhere) is in no
lookup.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rentwise.sources.schemas import CENSUS_MEDIANS, CENSUS_PERSONS, LGA_CODES, LGA_SUBURBS, LISTING_EXTRACT

# listing, scraped, host, superhost, host suburb, area, room, price, available, availability_30, rating
LISTING_ROWS = [
    (101, "2020-11-10", 1, "t", "Alder Bay", "Alder", "Entire home/apt", "$100.00", "t", 20.0, 90.0),
    (103, "2020-11-10", 2, "f", "O'Neil", "Alder", "Private room", "50", "f", 0.0, None),
    (105, "2020-11-10", 3, None, None, "Birch-Vale", "Entire home/apt", "$1,200.00", "t", 25.0, 100.0),
    (101, "2020-12-10", 1, "t", "Alder Bay", "Alder", "Entire home/apt", "100", "t", 10.0, 90.0),
    (102, "2020-12-11", 1, "t", "Alder Bay", "Alder", "Entire home/apt", "200", "t", 15.0, 80.0),
    (103, "2020-12-10", 2, "t", "O'Neil", "Alder", "Private room", "50", "t", 0.0, float("nan")),
    (104, "2020-12-10", 2, "t", "O'Neil", "Birch-Vale", "Entire home/apt", "300", "t", 30.0, 70.0),
    (105, "2020-12-10", 3, "NaN", "NaN", "Birch-Vale", "Entire home/apt", "1200", "t", 28.0, 100.0),
    (101, "2021-01-10", 1, "t", "Alder Bay", "Alder", "Entire home/apt", "120", "t", 0.0, 92.0),
    (103, "2021-01-10", 2, "t", "O'Neil", "Alder", "Entire home/apt", "ask", "t", 10.0, None),
    (104, "2021-01-10", 2, "t", "O'Neil", "Birch-Vale", "Entire home/apt", "300", "f", 5.0, 70.0),
    (106, "2021-01-10", 4, "f", "Overseas", "Nowhere", "Entire home/apt", "80", "f", 0.0, None),
]


def listing_scrapes(rows=LISTING_ROWS) -> list[tuple]:
    out = []
    for listing, scraped, host, superhost, suburb, area, room, price, available, avail, rating in rows:
        month = f"{scraped[5:7]}_{scraped[:4]}"
        arrived = dt.datetime(int(scraped[:4]), int(scraped[5:7]), 20, 2, 0)
        out.append(
            (
                listing, 1, scraped, host, f"Host {host}", "1/1/2015", superhost, suburb, area, "House", room, 2,
                price, available, avail, 1.0, rating, 9.0, 9.0, 9.0, 9.0, 9.0, f"{month}.csv", arrived,
            )
        )
    return out


def census_person_row(code: str, total: int) -> tuple:
    values = [code]
    for i, field in enumerate(CENSUS_PERSONS.fields[1:]):
        values.append(total if field.name == "tot_p_p" else 100 + i)
    return tuple(values)


def write_fixture(spark: SparkSession, folder: str, rows=LISTING_ROWS) -> str:
    """Write the five input tables of the fixture into ``folder``; returns it."""
    listing_schema = StructType(list(LISTING_EXTRACT.fields)).add("source_file", "string").add("arrived_at", "timestamp_ntz")
    tables = {
        "listing_scrapes": (listing_scrapes(rows), listing_schema),
        "lga_codes": ([(10001, "Alder"), (10002, "Birch-Vale")], LGA_CODES),
        "lga_suburbs": (
            [("ALDER", "ALDER BAY"), ("ALDER", "ALDER HILL"), ("BIRCH-VALE", "O'NEIL"), ("BIRCH-VALE", "BIRCH POINT")],
            LGA_SUBURBS,
        ),
        "census_persons": ([census_person_row("LGA10001", 20000), census_person_row("LGA10002", 30000)], CENSUS_PERSONS),
        "census_medians": (
            [("LGA10001", 30, 2000, 700, 400, 1800, 1.1, 1500, 2.5), ("LGA10002", 45, 3000, 800, 450, 1900, 1.2, 1600, 2.7)],
            CENSUS_MEDIANS,
        ),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def write_landing_file(folder: str, name: str, rows: list[tuple], arrived: dt.datetime, header: list[str] | None = None) -> str:
    """Write extract rows as a header CSV landing file with the given arrival time."""
    import csv

    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    columns = header or LISTING_EXTRACT.fieldNames()
    with open(path, "w", newline="", encoding="utf-8") as handle:
        writer = csv.writer(handle)
        writer.writerow(columns)
        for row in rows:
            writer.writerow(["" if v is None else v for v in row[: len(columns)]])
    stamp = arrived.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))
    return path


def extract_rows_by_file(rows=LISTING_ROWS) -> dict[str, list[tuple]]:
    """The fixture's landed rows grouped by landing file, as the 22 extract values."""
    out: dict[str, list[tuple]] = {}
    for row in listing_scrapes(rows):
        out.setdefault(row[22], []).append(row[:22])
    return out
