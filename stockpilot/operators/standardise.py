"""Map raw regional feeds onto the standard sales schema, merge them, set aside
unplaceable rows and keep the first delivered row of every (sku, region, date).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import AUSTRALIA, EUROPE, USA, FeedSpec
from ..functions import parse_date, parse_number, strip_text
from ..schemas import STANDARD_COLUMNS

_TEXT = ("sku", "product_name", "category")
_NUMBERS = ("units_sold", "local_price", "local_revenue", "current_inventory")
KEY = ("sku", "region", "date")
# Delivery order: earliest workbook first, then its row number.
DELIVERY_ORDER = ("received_at", "source_row")


def standardise(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """One standard row per raw row: trimmed text, parsed date and numbers, constant
    currency and region (the feed's own region cell is ignored), provenance kept.

    Cells are trimmed once in a first projection and parsed in a second; the
    optimizer keeps the two apart because the trimmed values are used twice.
    """
    m = spec.columns
    cells = [m[c] for c in (*_TEXT, "date", *_NUMBERS)]
    trimmed = df.select(
        "source_file", "source_row", "received_at", *[strip_text(F.col(c)).alias(c) for c in cells])
    cols = {name: F.col(m[name]) for name in _TEXT}
    cols["date"] = parse_date(F.col(m["date"]), spec.date_style, stripped=True)
    for name in _NUMBERS:
        cols[name] = parse_number(F.col(m[name]), stripped=True)
    cols["currency"] = F.lit(spec.currency)
    cols["region"] = F.lit(spec.region)
    cols["source_file"] = F.col("source_file")
    cols["source_row"] = F.col("source_row").cast("long")
    cols["received_at"] = F.col("received_at")
    return trimmed.select(*[cols[c].alias(c) for c in STANDARD_COLUMNS])


def standardise_australia(df: DataFrame) -> DataFrame:
    return standardise(df, AUSTRALIA)


def standardise_europe(df: DataFrame) -> DataFrame:
    return standardise(df, EUROPE)


def standardise_usa(df: DataFrame) -> DataFrame:
    return standardise(df, USA)


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Union by column name keeping every row (copies, restatements, reloads)."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def standard_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """All three feeds standardised and merged; ``feeds`` is keyed by region."""
    return union_feeds(
        standardise_australia(feeds[AUSTRALIA.region]),
        standardise_europe(feeds[EUROPE.region]),
        standardise_usa(feeds[USA.region]),
    )


def set_aside_reason(df: DataFrame) -> F.Column:
    """Why a standard row cannot be placed in a series, or null when it can."""
    return (
        F.when(F.col("sku").isNull() | (F.col("sku") == ""), F.lit("missing_sku"))
        .when(F.col("date").isNull(), F.lit("missing_date"))
    )


def rows_set_aside(std: DataFrame) -> DataFrame:
    """Standard rows without a sku or a date, with ``reason``; repeats kept."""
    return std.withColumn("reason", set_aside_reason(std)).where(F.col("reason").isNotNull())


def placeable_rows(std: DataFrame) -> DataFrame:
    """Standard rows with both a sku and a date (the complement of :func:`rows_set_aside`)."""
    return std.where(set_aside_reason(std).isNull())


def dedup_first(placeable: DataFrame, deliveries: str | None = None) -> DataFrame:
    """Keep the first delivered row per (sku, region, date).

    A column named ``deliveries``, if asked for, says how many rows of the key were delivered.

    First means earliest ``received_at``, then smallest ``source_row``; rows tied
    on both are copies. The first row wins even when its units are null. Each task
    keeps only the first of its own rows of a key before the shuffle: a key repeated
    millions of times costs one row per map task, not one giant window partition.
    """
    rest = [c for c in STANDARD_COLUMNS if c not in KEY and c not in DELIVERY_ORDER]
    if deliveries is None:
        return _numbered(placeable, [*KEY], rest).where(F.col("_nth") == 1).select(*STANDARD_COLUMNS)
    # The struct starts with the delivery order, so its minimum is the first row.
    first = F.min(F.struct(*DELIVERY_ORDER, *rest)).alias("kept")
    return (
        placeable.groupBy(*KEY)
        .agg(first, F.count(F.lit(1)).alias(deliveries))
        .select("*", *[F.col("kept")[c].alias(c) for c in (*DELIVERY_ORDER, *rest)])
        .select(*STANDARD_COLUMNS, deliveries)
    )


def _numbered(rows: DataFrame, key: list[str], rest: list[str]) -> DataFrame:
    """Rows with their place ``_nth`` in delivery order within ``key``."""
    return rows.withColumn("_nth", F.row_number().over(Window.partitionBy(*key).orderBy(*DELIVERY_ORDER, *rest)))


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count_col`` times, without building one huge array per row.

    Counts are split into chunks of at most ``chunk`` copies; the chunk rows are
    hashed on (row, chunk) before the second fan-out, so a row repeated a
    billion times is expanded by many tasks instead of one.
    """
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / F.lit(chunk)).cast("long") - 1))
    )
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk))
    spread = chunks.repartition(*[F.col(c) for c in df.columns if c != count_col], F.col("_chunk"))
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop(
        "_chunk", "_copy")


_VALUES = ("product_name", "category", "units_sold", "local_price", "local_revenue", "current_inventory")
_KEPT = ("source_file", "source_row", *_VALUES)


def _with_kept(std: DataFrame) -> DataFrame:
    """Distinct delivered rows with how often each came (``_n``) and the ``kept_`` columns of their key's first one.

    Identical rows are counted before the shuffle, which absorbs huge groups of copies. Rows
    that belong to no series have nothing in common, so each counts as a key of its own.
    """
    counted = std.groupBy(*KEY, *_KEPT).agg(F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("received_at"))
    unplaced = F.when(set_aside_reason(std).isNotNull(), F.struct("source_file", "source_row"))
    in_order = Window.partitionBy(*KEY, "_unplaced").orderBy(*DELIVERY_ORDER, *[c for c in STANDARD_COLUMNS if c in _KEPT])
    first = F.first(F.struct(*_KEPT)).over(in_order)
    return counted.withColumn("_unplaced", unplaced).withColumn("_kept", first).select(
        *KEY, *_KEPT, "_n", *[F.col("_kept")[c].alias(f"kept_{c}") for c in _KEPT])


def _same_row() -> Column:
    return (F.col("source_file") == F.col("kept_source_file")) & (F.col("source_row") == F.col("kept_source_row"))


def _kind() -> Column:
    same_values = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in _VALUES])
    return F.when(_same_row(), F.lit("reloaded")).when(same_values, F.lit("exact_copy")).otherwise(F.lit("restatement"))


def duplicate_counts(placeable: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """How many placeable rows are not the kept row of their key, and why.

    ``kind`` is ``reloaded`` (same workbook and row as the kept one), ``exact_copy``
    (same values) or ``restatement`` (other values). One occurrence of the kept row itself
    is not counted. ``kept`` is joined on the key; without it the first delivered rows
    are the kept ones and the rows are read once.
    """
    if kept is None:
        rows = _with_kept(placeable)
    else:
        counted = placeable.groupBy(*KEY, *_KEPT).agg(F.count(F.lit(1)).alias("_n"))
        rows = counted.join(kept.select(*KEY, *[F.col(c).alias(f"kept_{c}") for c in _KEPT]), list(KEY), "inner")
    return rows.select(
        *KEY, "source_file", "source_row", "kept_source_file", "kept_source_row", _kind().alias("kind"),
        (F.col("_n") - F.when(_same_row(), 1).otherwise(0)).alias("_n"),
    )


def dropped_duplicates(placeable: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Every placeable row that is not the kept row of its key, and why."""
    return repeat_rows(duplicate_counts(placeable, kept), "_n").drop("_n")


def workbook_row_accounting(std: DataFrame) -> DataFrame:
    """What became of every received row, per region and workbook.

    ``received`` counts the rows as delivered; the other columns count them again by
    their fate, so they add up to it. The rows are read once.
    """
    rows = _with_kept(std)
    aside = set_aside_reason(rows).isNotNull()
    kept = F.when(~aside & _same_row(), 1).otherwise(0)
    fate = rows.select("region", "source_file", "_n", kept.alias("_first"), F.when(aside, "set_aside").otherwise(_kind()).alias("_fate"))
    dropped = F.col("_n") - F.col("_first")
    fates = {"set_aside": "set_aside", "reloaded": "reloaded", "exact_copies": "exact_copy", "restatements": "restatement"}
    return fate.groupBy("region", "source_file").agg(
        F.sum("_n").alias("received"), F.sum("_first").cast("long").alias("kept"),
        *[F.sum(F.when(F.col("_fate") == f, dropped).otherwise(0)).alias(c) for c, f in fates.items()])
