"""Mixing sources to target weights, with a cap on how often a source may be repeated.

Each source gets words in proportion to its weight, but never more than ``max_epochs`` times
what it has.  What a capped source cannot take is shared among the others by weight, until no
source is above its cap.  A target is then met by whole repetitions of the source and, for the
remainder, by the documents that come first in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resale_analytics.llm.tables import WORD, read_table, written

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and the most often that a source is used.
SHARE, MAX_EPOCHS = 1.5, 2
#: Slices of a source's seeded order, so that no single task has to order a whole source.
SLICES = 4096


def seeded_order(seed: int, id_col: str, text_col: str) -> Column:
    """Place of a document in its source's random order; equal for rows with equal id and text."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def slice_of(place: Column) -> Column:
    """The slice of the seeded order that holds ``place``; slices follow the order of places."""
    return F.shiftright(place, 64 - (SLICES.bit_length() - 1))


def water_fill(sources: DataFrame, share: float, max_epochs: float, weights: tuple[float, ...]) -> DataFrame:
    """Adds ``target`` to ``(source, source_size)``; the table has one row per source.

    With the sources in order of cap / weight, the capped ones come first.  The water level is
    what they leave, divided by the weights of the rest, at the first source that it doesn't drown.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, whole = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    filled = (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                        F.pmod(F.row_number().over(everything) - 1, F.lit(len(weights))) + 1))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("ratio", F.col("cap") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(whole) * F.lit(float(share)))
              .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
              .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(whole)["level"]))
    return filled.withColumn("target", F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))


def plan_mix(docs: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS, weights: tuple[float, ...] = WEIGHTS,
             seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and per source its target and how to reach it.

    The second table has ``_source, source_size, target, _epochs`` (whole repetitions of every
    document) and ``_cut_slice, _cut_place``: documents up to there in the seeded order are taken
    once more.
    A boundary document is taken when at least half of it is due, so a source misses its target
    by half a document at most.  Null texts have no words; null is a source of its own.
    """
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    sizes = written(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"),
                                seeded_order(seed, id_col, text_col).alias("place")), "document_sizes")
    sizes = sizes.withColumn("slice", slice_of(F.col("place")))
    slices = sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = water_fill(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), share, max_epochs, weights)
    sources = written(sources.select("source", "source_size", "target",
                                     F.floor(F.coalesce(F.col("target") / F.col("source_size"), F.lit(0.0))).alias("epochs"))
                      .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "source_targets")
    upto = Window.partitionBy("source").orderBy("slice")
    starts = slices.withColumn("start", F.sum("slice_size").over(upto) - F.col("slice_size"))
    s = sources.select(F.col("source").alias("of"), "rest")
    cut = (starts.join(s, starts["source"].eqNullSafe(s["of"]))
           .filter((F.col("start") < F.col("rest")) & (F.col("start") + F.col("slice_size") >= F.col("rest")) & (F.col("rest") > 0))
           .select("of", F.col("slice").alias("cut_slice"), "start", "rest"))
    within = Window.partitionBy("source", "slice").orderBy("place")
    last = (sizes.join(cut, sizes["source"].eqNullSafe(cut["of"]) & (sizes["slice"] == cut["cut_slice"]))
            .withColumn("end", F.col("start") + F.sum("size").over(within))
            .groupBy("of", "cut_slice").agg(F.max(F.when(F.col("end") - F.col("size") / 2 <= F.col("rest"), F.col("place"))).alias("cut_place")))
    plan = (sources.join(last, sources["source"].eqNullSafe(last["of"]), "left")
            .select(F.col("source").alias("_source"), "source_size", "target", F.col("epochs").alias("_epochs"),
                    F.col("cut_slice").alias("_cut_slice"), F.col("cut_place").alias("_cut_place")))
    return sizes, written(plan, "mix_plan")


def repetitions(place: Column) -> Column:
    """How often the mix takes the document at ``place``, given its source's row of the plan."""
    more = (slice_of(place) < F.col("_cut_slice")) | ((slice_of(place) == F.col("_cut_slice")) & (place <= F.col("_cut_place")))
    return (F.col("_epochs") + F.when(more, 1).otherwise(0)).cast("int")


def mix(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, columns unchanged."""
    _, plan = plan_mix(docs, seed=seed, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    times = repetitions(seeded_order(seed, id_col, text_col))
    return (docs.join(plan, docs[source_col].eqNullSafe(F.col("_source")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).select(*[docs[c] for c in docs.columns]))


def mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document of the ``documents`` table, the words that the mix takes from it."""
    sizes, plan = plan_mix(read_table(spark, base_dir, "documents"))
    return (sizes.join(plan, sizes["source"].eqNullSafe(plan["_source"]))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * repetitions(F.col("place"))).alias("taken")))
