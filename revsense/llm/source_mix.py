"""Mix sources to target weights by entropy balancing.

Every document gets a rate between 0 and ``most`` copies.  Among all rates that
give each source its target number of words, the balanced ones stay closest in
entropy to an even mix; they are a logistic tilt of the document's size with one
multiplier per source.  The multipliers solve a convex dual problem by Newton
steps, each one aggregation over the table of document sizes.  The rates are
then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.session import checkpoint_root

#: Words end at white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Newton steps stop when every source is this close to its target, or after so many steps.
_CLOSE, _STEPS = 1e-3, 40
#: Rows of one source and size that one task may have to put in order.
_ROWS_IN_ORDER = 50_000
#: Single copies added or taken away to bring a source nearer to its target.
_REPAIRS = 3


def _targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: its size and target.  The windows run over sources, not documents."""
    sources = sizes.groupBy("name", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    everything = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int")))
    # A source stops at its largest size when the level that the others would share lies above it.
    stop = most * F.col("source_size")
    by_stop = everything.orderBy(stop / F.col("weight"), "name")
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(stop).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighed.withColumn("stop", stop.cast("double")).withColumn("level", level)
    free = F.col("stop") > F.col("level") * F.col("weight")
    shared = F.min(F.when(free, F.struct(F.col("stop") / F.col("weight"), "name", "level"))).over(everything)["level"]
    return levelled.select("name", "source_size", "documents", F.when(free, shared * F.col("weight")).otherwise(F.col("stop")).alias("target"), F.col("stop"))


def _rate(most: float):
    return most / (1 + F.exp(-F.col("tilt") * F.col("size") * F.col("documents") / F.col("source_size")))


def _balanced(cells: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Add to each source the multiplier ``tilt`` that gives it its target."""
    bounded = F.col("target").between(F.col("stop") * 1e-9, F.col("stop") * (1 - 1e-9)) & (F.col("source_size") > 0)
    edge = 1e6
    state = targets.withColumns(
        {
            "open": bounded,
            "low": F.lit(-edge),
            "high": F.lit(edge),
            "tilt": F.when(bounded, 0.0).when(F.col("target") > 0, edge).otherwise(-edge),
        }
    ).checkpoint()
    for _ in range(_STEPS):
        if not state.where("open").limit(1).count():
            break
        rate = _rate(most)
        slope = rate * (1 - rate / most) * F.col("size") * F.col("documents") / F.col("source_size")
        sums = (
            cells.join(state.where("open"), "name")
            .groupBy("name")
            .agg(F.sum(F.col("rows") * F.col("size") * rate).alias("now"), F.sum(F.col("rows") * F.col("size") * slope).alias("slope"))
        )
        over = F.col("now") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - (F.col("now") - F.col("target")) / F.greatest(F.col("slope"), F.lit(1e-300))
        off = F.abs(F.col("now") - F.col("target")) > _CLOSE * F.col("target")
        moved = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = (
            state.join(sums, "name", "left")
            .select(
                *targets.columns,
                F.coalesce(off & F.col("open"), F.lit(False)).alias("open"),
                F.coalesce(F.when(F.col("now").isNotNull(), low), F.col("low")).alias("low"),
                F.coalesce(F.when(F.col("now").isNotNull(), high), F.col("high")).alias("high"),
                F.coalesce(F.when(off, moved), F.col("tilt")).alias("tilt"),
            )
            .checkpoint()
        )
    return state


def _whole_copies(cells: DataFrame, most: float) -> DataFrame:
    """Copies for each cell of equal documents, so that every source comes near its target.

    Running sums of the rates are rounded, in order of size, which leaves a
    source off by half its largest document at most; single copies of a
    fitting size then make up for what is left.
    """
    running = F.sum(F.col("rows") * _rate(most)).over(Window.partitionBy("name").orderBy("size", "part"))
    last = F.lag("running", 1, 0.0).over(Window.partitionBy("name").orderBy("size", "part"))
    cells = cells.withColumn("running", running).withColumn("copies", F.round("running") - F.round(last))
    cells = cells.select("name", "size", "part", "rows", "target", F.least("copies", F.col("rows") * most).cast("bigint").alias("copies")).checkpoint()
    for _ in range(_REPAIRS):
        short = cells.groupBy("name").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("short"))
        change = F.when(F.col("short") > 0, 1).otherwise(-1)
        fits = (F.col("copies") + change).between(0, F.col("rows") * most) & (F.abs(F.col("short") - change * F.col("size")) < F.abs("short"))
        best = (
            cells.join(short, "name")
            .where(fits)
            .groupBy("name")
            .agg(F.min(F.struct(F.abs(F.col("short") - change * F.col("size")).alias("off"), "size", "part", change.alias("change"))).alias("best"))
            .select("name", "best.size", "best.part", "best.change")
        )
        cells = cells.join(best, ["name", "size", "part"], "left").select(
            "name", "size", "part", "rows", "target", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies")
        ).checkpoint()
    return cells


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most: int = 2,
) -> DataFrame:
    """How many copies of each document a mix of the sources takes.

    Sources in order of code point, null last, get the ``weights`` in turn and
    share ``share`` times the words of all documents; no source is asked for
    more than ``most`` times its own words, and what it cannot give goes to the
    others by weight.  Returns key, size (words; null text has none),
    source_size, target (words asked of the source), copies and taken (words
    taken, repeats counted).  Equal input gives equal copies; rows that share a
    key each get their own.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select(
        F.col(key).alias("id"),
        F.col(source).cast("string").alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("name"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    ).checkpoint()
    cells = sizes.groupBy("name", "size").agg(F.count("*").alias("rows")).checkpoint()
    sources = _balanced(cells, _targets(sizes, weights, share, most), most)

    # Cells with very many rows are cut into parts, so that no task has to put them all in order.
    parts = F.ceil(F.col("rows") / _ROWS_IN_ORDER)
    dealt = sizes.join(cells, ["name", "size"]).select("id", "name", "size", F.pmod(F.xxhash64("id"), parts).alias("part"))
    in_parts = dealt.groupBy("name", "size", "part").agg(F.count("*").alias("rows"))
    copies = _whole_copies(in_parts.join(sources, "name"), most)
    place = F.row_number().over(Window.partitionBy("name", "size", "part").orderBy(F.xxhash64("id"), "id"))
    even = F.floor(F.col("copies") / F.col("rows"))
    return (
        dealt.withColumn("place", place)
        .join(copies.drop("target"), ["name", "size", "part"])
        .join(sources.select("name", "source_size", "target"), "name")
        .withColumn("copies", (even + F.when(F.col("place") <= F.col("copies") - even * F.col("rows"), 1).otherwise(0)).cast("int"))
        .select(F.col("id").alias(key), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents' sources 5 to 2 to 1, in turn, to one and a half times their words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", F.col("target").cast("double").alias("target"), "taken", "copies")
