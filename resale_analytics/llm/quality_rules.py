"""Quality rules whose limits follow the data.

A few rules hold everywhere: a document has enough words and doesn't mostly repeat itself.  The
others compare a document with its own kind.  Quantile sketches of four shares are kept per
language and source; they merge, so a source with few documents is judged by the sketch of its
language, or of everything.  A document fails when a share lies far outside the middle half of its kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.llm.tables import SPACE, WORD, keep_rows, read_table, row_key, written

#: A document with fewer words fails, as does one with a larger percentage of repeated words.
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: Words in a row that count as repeated when they occur again in the same text.
WINDOW = 5
#: Share measured: (numerator, denominator, least distance from the median that can fail).
SHARES = {
    "symbols": ("n_symbols", "word_chars", 0.05),
    "capitals": ("n_capitals", "word_chars", 0.25),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.40),
    "short_words": ("n_words", "word_chars", 0.15),  # words a character: high where letters or digits stand alone
}
#: A share fails beyond median + FENCE * (distance to the nearer quartile); a kind needs MIN_KIND documents.
FENCE, MIN_KIND = 8.0, 200


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur at least twice in the array."""
    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        # Equal windows stand side by side once sorted; their positions, in order, give the words.
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(F.transform(s, lambda x, j: F.when(
            (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"]), x["i"])), lambda i: i.isNotNull()))
        return let(F.sort_array(twice), lambda p: F.aggregate(
            F.transform(p, lambda i, j: F.least(F.coalesce(F.get(p, j + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n))

    counted = let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(windows(hashes), lambda found: F.when(
        F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def measures(text: Column) -> dict[str, Column]:
    """The counts that the rules use; null counts as empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "words": F.filter(F.split(text, f"{SPACE}+"), lambda w: w != ""),
        "word_chars": F.length(F.regexp_replace(text, f"{SPACE}+", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long"),
        "line_counts": let(lines, lambda found: F.struct(F.size(found).cast("long").alias("n_lines"), (
            F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"))),
    }


def measured(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    base = docs.select(*row_key(id_col, text_col), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                       *[c.alias(name) for name, c in measures(F.col(text_col)).items()])
    return base.select("_id", "_text", "lang", "source", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
                       "n_capitals", "line_counts.*", repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def share(name: str) -> Column:
    part, whole, _ = SHARES[name]
    return F.coalesce(F.col(part) / F.when(F.col(whole) > 0, F.col(whole)), F.lit(0.0))


def limits(counts: DataFrame) -> DataFrame:
    """``(lang, source)`` with one limit for each share, from merged quantile sketches.

    Poor documents raise the upper quartile once they are a quarter of a kind, so the nearer quartile
    gives the spread.  Where they are most of a kind, the limit of everything plus the least distance
    still holds.
    """
    names = list(SHARES)
    merged = lambda df, *key: df.groupBy(*key).agg(*[F.kll_merge_agg_double(n).alias(n) for n in names])
    size = lambda sketch: F.kll_sketch_get_n_double(sketch)
    kinds = written(counts.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(share(n)).alias(n) for n in names]), "share_sketches")
    langs = merged(kinds, "lang").select(F.col("lang").alias("of"), F.struct(*names).alias("by_lang"))
    everything = merged(kinds).select(F.struct(*names).alias("overall"))
    judged = kinds.join(langs, kinds["lang"].eqNullSafe(langs["of"])).join(F.broadcast(everything))  # one row

    def fence(sketch: Column, least: float) -> Column:
        lower, middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        return middle + F.greatest(F.lit(least), F.lit(FENCE) * F.least(upper - middle, middle - lower))

    def limit(name: str) -> Column:
        overall, least = F.col("overall")[name], SHARES[name][2]
        sketch = (F.when(size(F.col(name)) >= MIN_KIND, F.col(name))
                  .when(size(F.col("by_lang")[name]) >= MIN_KIND, F.col("by_lang")[name]).otherwise(overall))
        return F.least(fence(sketch, least), fence(overall, least) + least)

    return judged.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[limit(n).alias(f"max_{n}") for n in names])


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Counts and verdict for each row of ``docs``.

    ``base_failed`` marks too few words or too many repeated ones; ``kept`` is false for those and
    for documents beyond a limit of their language and source.  Null and empty texts have no words
    and fail.  Null languages and sources are kinds of their own.  Repeated rows get equal verdicts;
    an empty table gives no rows.
    """
    counts = written(measured(docs, id_col, text_col, lang_col, source_col), "quality_counts")
    bounds = written(limits(counts), "quality_limits")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for name in SHARES:
        usual = usual & (share(name) <= F.col(f"max_{name}"))
    return (counts.join(bounds, counts["lang"].eqNullSafe(bounds["_lang"]) & counts["source"].eqNullSafe(bounds["_source"]))
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & usual).drop("_lang", "_source"))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``docs`` without the rows that the rules reject, columns unchanged."""
    return keep_rows(docs, judge(docs, id_col, text_col, lang_col, source_col).filter("kept"), id_col, text_col)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document of the ``documents`` table."""
    return judge(read_table(spark, base_dir, "documents")).select(
        F.col("_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_capitals", "n_lines", *[f"max_{n}" for n in SHARES])
