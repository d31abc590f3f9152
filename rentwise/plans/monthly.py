"""A lasting warehouse that monthly extracts are added to.

Every month's work is in proportion to that month:

- bronze, silver and fact rows are written as the month's own pieces;
- histories keep open and closed versions apart. Open versions lie in buckets by
  key, and only buckets that have a host or listing of the month are written again.
  Versions that close are added once and never touched again;
- the month's facts are joined to the versions in force on their dates, once: a
  later month can't change which version that is, since its versions start after
  every date that their key had before;
- marts keep aggregates per scrape month. Those of the few scrape months that the
  extract has rows of are replaced. What compares one month with another is computed
  from the aggregates when a mart is read.

After each month one new catalog is published, so that readers see the tables of
either the month before or the month itself. A month that arrives after later ones
makes them be applied again, from their stored rows; until that is done, readers keep
what they had.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentwise.operators.history import scd2_merge
from rentwise.plans import bronze, marts, silver, star
from rentwise.plans.silver import HOST_ATTRIBUTES, PROPERTY_ATTRIBUTES
from rentwise.sources.stored import PIECE, Pieces, StoredTables, merged

LOG = logging.getLogger("rentwise.monthly")

#: Layer of every table and mart, lower layers first.
LAYERS = {
    "bronze_listings": "bronze",
    "silver_listings": "silver",
    "silver_host": "silver",
    "silver_property": "silver",
    "silver_census_persons": "silver",
    "silver_census_medians": "silver",
    "silver_lga_codes": "silver",
    "silver_lga_suburbs": "silver",
    "host_history": "history",
    "property_history": "history",
    "fact_listings": "star",
    "dim_host": "star",
    "dim_property": "star",
    "dim_lga_suburb": "star",
    "dim_census": "star",
    "mart_listing_neighbourhood": "mart",
    "mart_property_type": "mart",
    "mart_host_neighbourhood": "mart",
}

HISTORY_SCHEMAS = {
    "host_history": "host_id bigint, host_name string, host_since date, host_is_superhost string, "
    "host_neighbourhood string, valid_from date, valid_to date",
    "property_history": "listing_id bigint, listing_neighbourhood string, property_type string, room_type string, "
    "accommodates int, valid_from date, valid_to date",
}

#: For each history: its rows, key, attributes and dimension.
HISTORIES = {
    "host_history": ("silver_host", "host_id", HOST_ATTRIBUTES, "dim_host", star.dim_host),
    "property_history": ("silver_property", "listing_id", PROPERTY_ATTRIBUTES, "dim_property", star.dim_property),
}

#: For each mart: aggregates of enriched facts and suburbs, and the mart made from them.
MARTS: dict[str, tuple[Callable[[DataFrame, DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]] = {
    "mart_listing_neighbourhood": (lambda rows, _: marts.area_groups(rows), marts.area_kpis),
    "mart_property_type": (lambda rows, _: marts.type_groups(rows), marts.type_kpis),
    "mart_host_neighbourhood": (marts.mart_host_neighbourhood, lambda groups: groups),
    "mart_listing_neighbourhood_corrected": (lambda rows, _: marts.area_groups(rows, marts.CORRECTED), lambda groups: marts.area_kpis(groups, marts.CORRECTED)),
}
#: Extracts that are loaded at the same time.
MONTHS_AT_ONCE = 4
PUBLISHED_MARTS = ("mart_listing_neighbourhood", "mart_property_type", "mart_host_neighbourhood")


def calendar_place(month: str) -> tuple[int, int]:
    """(year, month) of an ``MM_YYYY`` label, which sorts in calendar order."""
    return int(month[3:]), int(month[:2])


def load_number(label: str) -> Column:
    """The number of an ``MM_YYYY`` label in calendar order."""
    return F.substring(label, 4, 4).cast("int") * 12 + F.substring(label, 1, 2).cast("int")


def _together(*calls: Callable[[], dict]) -> Pieces:
    """Run writes that don't need each other at the same time; returns their pieces."""
    with ThreadPoolExecutor(len(calls)) as pool:
        return merged([f.result() for f in [pool.submit(call) for call in calls]])


class MonthlyWarehouse:
    """The warehouse in one folder, which may be new or hold months of earlier runs.

    ``buckets`` is the number of parts that open versions are divided into; it is kept
    from the first run on. ``mart_names`` are the marts to keep current.
    """

    def __init__(self, spark: SparkSession, location: str, mart_names: Sequence[str] = PUBLISHED_MARTS, buckets: int = 16):
        self.spark, self.mart_names = spark, tuple(mart_names)
        self.store = StoredTables(spark, location)
        # loaded: by month, the layers that only depend on its own extract.
        # applied: steps with their months, in calendar order. published: those that readers see.
        self.catalog = self.store.read_catalog() or {"buckets": buckets, "lookups": {}, "loaded": {}, "applied": [], "published": []}
        self.store.schemas = {h: StructType.fromDDL(schema).json() for h, schema in HISTORY_SCHEMAS.items()} | self.store.schemas

    # Reading ------------------------------------------------------------------

    def months(self) -> list[str]:
        """Completed months that readers see, in calendar order."""
        return [m for step in self.catalog["published"] for m in step["months"]]

    def _pieces(self, steps: list[dict]) -> Pieces:
        loaded = [self.catalog["loaded"][m] for step in steps for m in step["months"]]
        return merged([self.catalog["lookups"], *loaded, *[step["pieces"] for step in steps]])

    def table(self, name: str) -> DataFrame:
        """A stored table, or a mart made from its stored aggregates, as published last."""
        rows = self.store.read(name, self.pieces(name))
        return MARTS[name][1](rows) if name in MARTS else rows

    def pieces(self, name: str) -> dict[str, tuple[str, int]]:
        """Folder and row count of each piece of a published table."""
        return {piece: tuple(about) for piece, about in self._pieces(self.catalog["published"]).get(name, {}).items()}

    def publish_views(self) -> None:
        """Offer all tables and marts to ad-hoc SQL in this session, under their names."""
        for name in self._pieces(self.catalog["published"]):
            self.table(name).createOrReplaceTempView(name)

    def row_counts(self) -> DataFrame:
        """Rows of every table and mart after each month: load_month, table_name, layer and row_count."""
        report = []
        for last, step in enumerate(self.catalog["published"], 1):
            pieces = self._pieces(self.catalog["published"][:last])
            report += [
                (step["months"][-1], name, layer, sum(n for _, n in pieces.get(name, {}).values())) for name, layer in LAYERS.items()
            ]
        return self.spark.createDataFrame(report, "load_month string, table_name string, layer string, row_count bigint")

    # Writing ------------------------------------------------------------------

    def load_lookups(self, lga_codes: DataFrame, lga_suburbs: DataFrame, census_persons: DataFrame, census_medians: DataFrame) -> None:
        """Load the lookups and census tables. Months applied before are applied again, as marts use the lookups."""
        codes, suburbs = silver.silver_lga_codes(bronze.bronze_copy(lga_codes)), silver.silver_lga_suburbs(bronze.bronze_lga_suburbs(lga_suburbs))
        persons, medians = silver.silver_census_persons(bronze.bronze_copy(census_persons)), silver.silver_census_medians(bronze.bronze_copy(census_medians))
        tables = {
            "silver_lga_codes": codes,
            "silver_lga_suburbs": suburbs,
            "silver_census_persons": persons,
            "silver_census_medians": medians,
            "dim_lga_suburb": star.dim_lga_suburb(suburbs, codes),
            "dim_census": star.dim_census(persons, medians),
        }
        self.catalog["lookups"] = _together(*[lambda n=n, t=t: {n: self.store.write(n, t, "all")} for n, t in tables.items()])
        self.catalog["applied"] = []

    def add_months(self, raw: DataFrame, months: Sequence[str], at_once: bool = False, reload: Sequence[str] = ()) -> None:
        """Bring the warehouse up to date with monthly extracts, in calendar order.

        ``raw`` has raw listing rows with their ``load_month``; ``months`` are those to
        take from it. Months that are stored already aren't loaded again, except those in
        ``reload``, which replace what was stored. All models are current, and the month is
        recorded, before the next one begins; with ``at_once`` this happens once, after
        the last month. A stopped run goes on where it stopped.
        """
        loaded = self.catalog["loaded"]
        new = set(months) - (set(loaded) - set(reload))
        due = sorted(set(loaded) | set(months), key=calendar_place)
        # What was applied stays valid up to the first month that is new.
        valid = []
        for step in self.catalog["applied"]:
            done = [m for s in valid for m in s["months"]] + step["months"]
            if due[: len(done)] != done or new & set(step["months"]):
                break
            valid.append(step)
        self.catalog["applied"] = valid
        waiting = due[sum(len(s["months"]) for s in valid) :]
        for batch in [waiting] * bool(waiting) if at_once else [[m] for m in waiting]:
            fresh = [m for m in batch if m in new]
            if fresh:
                loaded.update(self._load(raw.where(F.col("load_month").isin(fresh)), fresh))
            self.catalog["applied"].append({"months": batch, "pieces": self._apply(batch)})
            if set(self.months()) <= {m for s in self.catalog["applied"] for m in s["months"]}:
                self.catalog["published"] = list(self.catalog["applied"])
            self.store.publish_catalog(self.catalog)
            LOG.info("months up to %s are complete", batch[-1])

    def _load(self, raw: DataFrame, months: list[str]) -> dict[str, Pieces]:
        """Write the layers that have one row for each row of an extract."""
        with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
            return dict(zip(months, pool.map(lambda m: self._load_month(raw.where(F.col("load_month") == m), m), months), strict=True))

    def _load_month(self, raw: DataFrame, month: str) -> Pieces:
        written = {"bronze_listings": self.store.write("bronze_listings", bronze.bronze_listings(raw), month)}
        if not written["bronze_listings"]:
            return {}
        rows = self.store.read("bronze_listings", written["bronze_listings"])
        counts = {name: n for name, (_, n) in written["bronze_listings"].items()}
        listings = silver.silver_listings(rows)
        layers = {
            "silver_listings": listings,
            "silver_host": silver.silver_host(rows),
            "silver_property": silver.silver_property(rows),
            "fact_listings": star.fact_listings(listings),
        }
        return merged([written, _together(*[lambda n=n, t=t: {n: self.store.write(n, t, month, counts)} for n, t in layers.items()])])

    def _apply(self, months: list[str]) -> Pieces:
        """Advance the histories, join the months' facts to them and renew the marts they touch."""
        before = self._pieces(self.catalog["applied"])
        own = merged([self.catalog["loaded"][m] for m in months])
        written = _together(*[lambda h=h: self._advance(h, before.get(h, {}), own, months[-1]) for h in HISTORIES])
        if not self.mart_names or "fact_listings" not in own:
            return written
        facts = self.store.read("fact_listings", own["fact_listings"])
        touched = sorted(r[0] for r in facts.select(F.trunc("scraped_date", "month")).distinct().collect() if r[0])
        tables = merged([before, written])
        in_reach = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(touched[0]))
        hosts, listings = (self.store.read(d, tables[d]).where(in_reach) for d in ("dim_host", "dim_property"))
        enriched = star.enriched_fact(facts, hosts, listings, histories_from_same_rows=False)
        counts = {months[-1]: sum(n for _, n in own["fact_listings"].values())}
        written["enriched_fact"] = self.store.write("enriched_fact", enriched, months[-1], counts)
        tables = merged([before, written])
        rows = self.store.read("enriched_fact", tables["enriched_fact"])
        rows = rows.where((F.col("scraped_date") >= touched[0]) & F.trunc("scraped_date", "month").isin(touched))
        suburbs = self.store.read("silver_lga_suburbs", tables["silver_lga_suburbs"]) if "silver_lga_suburbs" in tables else None

        def renew(name: str) -> dict:
            groups = MARTS[name][0](rows, suburbs)
            month = F.date_format("_month", "yyyy-MM") if "_month" in groups.columns else F.concat(F.substring("month_year", 4, 4), F.lit("-"), F.substring("month_year", 1, 2))
            return {name: self.store.write(name, groups, month)}

        return merged([written, _together(*[lambda n=n: renew(n) for n in self.mart_names])])

    def _advance(self, history: str, stored: dict, own: Pieces, month: str) -> Pieces:
        """Merge the months' rows into a history: new pieces of it and of its dimension."""
        source, key, attributes, dimension, as_dimension = HISTORIES[history]
        if source not in own:
            return {}
        batch = self.store.read(source, own[source], with_piece=True).withColumn("load", load_number(PIECE))
        bucket = F.concat(F.lit("open-"), F.pmod(F.hash(key), F.lit(self.catalog["buckets"])).cast("string"))
        touched = {r[0] for r in batch.select(bucket).distinct().collect()}
        still_open = self.store.read(history, {name: piece for name, piece in stored.items() if name in touched})
        versions = scd2_merge(still_open, batch, key, "scraped_date", attributes, load="load")
        place = F.when(F.col("valid_to").isNull(), bucket).otherwise(F.lit(f"closed-{month}"))
        pieces = self.store.write(history, versions, place)
        rows = as_dimension(self.store.read(history, pieces, with_piece=True), PIECE)
        counts = {name: n for name, (_, n) in pieces.items()}
        return {history: pieces, dimension: self.store.write(dimension, rows, F.col(PIECE), counts)}
