"""Repairs of stored people: align the four tables again, drop people inserted twice, trace ids to messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.relational import number_rows
from feedloom.operators.store_checks import repair_float_text
from feedloom.people import STORE_TABLES, TABLE_ORDER

# Columns of a stored person over all four tables; both tables that hold a username keep theirs.
PERSON_COLUMNS = {
    t: {name: "login_username" if t == "logins" else name for name, _, _ in STORE_TABLES[t]} for t in TABLE_ORDER
}
ALL_COLUMNS = [c for t in TABLE_ORDER for c in PERSON_COLUMNS[t].values()]
COVERED_IDS = 1 << 10


def aligned_people(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rank ``n``: the n-th rows by id of the four tables, and their ids as ``<table>_id``.

    A table with fewer rows gives NULLs. Loads insert one row per person into every table in one
    order, so rows of one rank belong together even where the tables' own ids have drifted apart.
    Float-formatted numbers are mended. The tables are stacked and grouped by rank: one shuffle for all.
    """
    parts = []
    for t in TABLE_ORDER:
        own = {new: F.col(old) for old, new in PERSON_COLUMNS[t].items()} | {f"{t}_id": F.col("id")}
        ids = [f"{x}_id" for x in TABLE_ORDER]
        kinds = {c: "bigint" if c in ids else "string" for c in ALL_COLUMNS + ids}
        ranked = number_rows(tables[t], [], "id", name="n")
        parts.append(ranked.select("n", *[own.get(c, F.lit(None)).cast(k).alias(c) for c, k in kinds.items()]))
    stacked = reduce(DataFrame.unionByName, parts)
    people = stacked.groupBy("n").agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns if c != "n"])
    return people.withColumns({c: repair_float_text(F.col(c)) for c in ("street_number", "postcode")})


def distinct_people(aligned: DataFrame) -> DataFrame:
    """People equal in every stored value, once: a dense ``id`` in order of their first rank, and ``copies``.

    NULL equals NULL. Copies are counted before they are shuffled, so one person inserted by every load is no hot key.
    """
    once = aligned.groupBy(*ALL_COLUMNS).agg(F.min("n").alias("n"), F.count(F.lit(1)).alias("copies"))
    return number_rows(once, [], "n").select("id", *ALL_COLUMNS, "copies")


def tables_of(people: DataFrame) -> dict[str, DataFrame]:
    """The four tables from people with an ``id``."""
    return {t: people.select("id", *[F.col(new).alias(old) for old, new in PERSON_COLUMNS[t].items()]) for t in TABLE_ORDER}


def id_origins(tables: dict[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """The ledger entries that cover each stored id, with the person's place in the message.

    An entry says which ids the people of one message got in each table, as a first id and a count.
    Both sides are cut into ranges of ``COVERED_IDS`` ids and joined on the range, so an id is compared only
    with entries near it. Entries repeated for one load and message count once; an id that none covers
    has NULLs, one that several cover has a row for each.
    """
    entries = ledger.dropDuplicates(["load_no", "topic", "partition", "offset"]).where("people > 0")
    firsts = F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(f"{t}_id").alias("first")) for t in TABLE_ORDER])
    spans = entries.select("load_no", "topic", "partition", "offset", "people", F.inline(firsts))
    width = F.lit(COVERED_IDS)
    touched = F.sequence(F.floor(F.col("first") / width), F.floor((F.col("first") + F.col("people") - 1) / width))
    spans = spans.withColumn("range", F.explode(touched)).withColumnRenamed("table_name", "in_table")
    ids = reduce(DataFrame.unionByName, [tables[t].select(F.lit(t).alias("table_name"), "id") for t in TABLE_ORDER])
    ids = ids.withColumn("at", F.floor(F.col("id") / width))
    covers = (F.col("table_name") == F.col("in_table")) & (F.col("at") == F.col("range")) & (F.col("id") >= F.col("first")) & (F.col("id") < F.col("first") + F.col("people"))
    return ids.join(spans, covers, "left").select(
        "table_name", "id", "load_no", "topic", "partition", "offset", (F.col("id") - F.col("first")).cast("int").alias("pos")
    )
