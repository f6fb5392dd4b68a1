"""Incremental collection of the catalog feed: run trimming, the cursor cut and cursor carry.

A *run* is one paging through one brand and category.  Runs of a (brand, category) are
applied in the order of their earliest capture time, then run id.  Within a run, pages are
kept until the first failed or empty page; with a cursor (the first listing id seen on page
1 of an earlier run) the run is also cut after the first page holding that id.

Everything is computed on one small summary row per page or per run; listing rows are only
joined back at the end.  Most runs set the cursor whatever it was before, so the runs of a
(brand, category) are cut after each of them, and the cursor is carried only within the
short stretches between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resale_analytics.functions import json_values as J

PAIR = ["brand_id", "category_id"]
# Characters of a failed page's body kept for the quarantine.
BODY_HEAD_CHARS = 4000
PAGE_KEY = ["run_id", "page_seq"]


def page_facts(pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One compact row per landed page (distinct with ``dedupe``), from a single parse of its payload:
    provenance, ``failed`` (status not 200 or not a JSON object), ``item_count``, ``first_id``
    and ``entries`` (ARRAY of ``pos, id, title`` of its items).  Everything else in the
    incremental jobs is derived from these rows, never from the payload again."""
    usable = (F.col("status") == 200) & J.looks_like_object(F.col("payload"))
    doc = F.when(usable, J.parse(F.col("payload")))
    items = J.array_of(doc, "$.items")
    entries = F.transform(items, lambda x, i: F.struct(
        i.alias("pos"), J.get(x, "$.id", "bigint").alias("id"), J.get(x, "$.title", "string").alias("title")))
    head = F.when(doc.isNull(), F.substring(F.col("payload"), 1, BODY_HEAD_CHARS))
    facts = pages.select("run_id", *PAIR, "captured_at", "page_seq", "page", "status", doc.isNull().alias("failed"),
                         F.coalesce(F.size(items), F.lit(0)).alias("item_count"), entries.alias("entries"), head.alias("body_head"))
    return (facts.dropDuplicates(PAGE_KEY) if dedupe else facts).withColumn("first_id", F.get(F.col("entries"), 0)["id"])


def page_summary(pages: DataFrame) -> DataFrame:
    """One row per distinct catalog page: provenance, ``failed`` (not 200 or not a JSON
    object), ``item_count`` and ``first_id`` (id at position 0)."""
    return page_facts(pages).drop("entries", "body_head")


def fact_items(facts: DataFrame) -> DataFrame:
    """Item rows ``(run_id, page_seq, brand_id, category_id, pos, id, title)`` of page facts."""
    return facts.select(*PAGE_KEY, *PAIR, F.inline("entries"))


def run_summary(pages: DataFrame) -> DataFrame:
    """Per run: pair, earliest capture, first stop page and whether a failure caused it,
    whether page 1 survives the trim, its first id and capture time."""
    bad = F.col("failed") | (F.col("item_count") == 0)
    first_bad = F.min(F.when(bad, F.struct(F.col("page_seq").alias("seq"), F.col("failed").alias("failed"))))
    page1 = F.max(F.when((F.col("page_seq") == 1) & ~bad,
                         F.struct(F.col("first_id").alias("id"), F.col("captured_at").alias("at"))))
    agg = (pages.groupBy("run_id", *PAIR)
           .agg(F.min("captured_at").alias("started_at"), first_bad.alias("_bad"), page1.alias("_p1"),
                F.max(F.col("failed").cast("int")).alias("_any_failed")))
    return agg.select(
        "run_id", *PAIR, "started_at",
        F.col("_bad")["seq"].alias("stop_seq"),
        F.coalesce(F.col("_bad")["failed"], F.lit(False)).alias("ended_by_failure"),
        F.col("_p1").isNotNull().alias("page1_kept"),
        F.col("_p1")["id"].alias("page1_first_id"),
        F.col("_p1")["at"].alias("page1_captured_at"),
        (F.col("_any_failed") == 1).alias("any_failed"))


def trimmed_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Pages before their run's first failed or empty page."""
    stops = runs.select("run_id", "stop_seq")
    return (pages.join(stops, "run_id")
            .filter(F.col("stop_seq").isNull() | (F.col("page_seq") < F.col("stop_seq"))).drop("stop_seq"))


def initial_cursors(cursors: DataFrame) -> DataFrame:
    return cursors.select(*PAIR, "last_seen_item_id", "updated_at").dropDuplicates(PAIR)


def run_stretches(runs: DataFrame, cursors: DataFrame) -> DataFrame:
    """Each pair's runs in order, cut after every run that sets the cursor whatever came before.

    Such a run keeps its page 1 and does not end in a failure.  One row per stretch: the cursor it
    starts with and its runs, nearly always a single one.
    """
    order = Window.partitionBy(*PAIR).orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    sets = F.col("page1_kept") & ~F.col("ended_by_failure")
    set_to = F.struct(F.col("page1_first_id").alias("cursor"), F.col("page1_captured_at").alias("updated_at"))
    placed = runs.select("*", F.count_if(sets).over(order).alias("stretch"),
                         F.last(F.when(sets, set_to), ignorenulls=True).over(order).alias("_set"))
    run = F.struct("started_at", "run_id", "page1_kept", "page1_first_id", "page1_captured_at", "ended_by_failure")
    stored = initial_cursors(cursors).select(*PAIR, F.struct(F.col("last_seen_item_id").alias("cursor"), "updated_at").alias("_stored"))
    none = F.struct(F.lit(None).cast("bigint").alias("cursor"), F.lit(None).cast("timestamp").alias("updated_at"))
    return (placed.groupBy(*PAIR, "stretch").agg(F.first("_set").alias("_set"), F.array_sort(F.collect_list(run)).alias("runs"))
            .join(stored, PAIR, "left").select(*PAIR, F.coalesce("_set", "_stored", none).alias("start"), "runs"))


def possible_cursors(stretches: DataFrame) -> DataFrame:
    """``(run_id, cursor_value)``: the values that may be in force when a run starts."""
    moved = F.filter("runs", lambda r: r["page1_kept"])
    values = F.array_distinct(F.concat(F.array(F.col("start")["cursor"]), F.transform(moved, lambda r: r["page1_first_id"])))
    values = F.when(F.size("runs") == 1, F.array(F.col("start")["cursor"])).otherwise(values)
    return (stretches.select(F.explode(F.col("runs")["run_id"]).alias("run_id"), values.alias("_values"))
            .select("run_id", F.explode("_values").alias("cursor_value")).filter(F.col("cursor_value").isNotNull()))


def carry_cursors(stretches: DataFrame, hits: DataFrame) -> DataFrame:
    """Fold the cursor through the runs of each stretch.

    ``hits`` holds ``(run_id, cursor_value, hit_seq)``: the first trimmed page of a run holding a
    possible cursor value.  Returns per run ``(brand_id, category_id, run_id, started_at,
    cursor_in_force, hit_seq, new_cursor, new_cursor_at)``.
    """
    rows = stretches.withColumn("first_run", F.col("runs")[0]["run_id"])
    entry = F.struct(F.struct("run_id", "cursor_value"), "hit_seq")
    found = (rows.select("first_run", F.explode(F.col("runs")["run_id"]).alias("run_id")).join(hits, "run_id")
             .groupBy("first_run").agg(F.map_from_entries(F.collect_list(entry)).alias("hits")))
    rows = rows.join(found, "first_run", "left")
    out_type = ("array<struct<run_id:bigint,started_at:timestamp,cursor_in_force:bigint,hit_seq:bigint,"
                "new_cursor:bigint,new_cursor_at:timestamp>>")
    init = F.struct(F.col("start")["cursor"].alias("cursor"), F.col("start")["updated_at"].alias("updated_at"), F.array().cast(out_type).alias("out"))

    def step(acc: Column, x: Column) -> Column:
        c = acc["cursor"]
        hit_seq = F.when(c.isNotNull(), F.try_element_at("hits", F.struct(x["run_id"].alias("run_id"), c.alias("cursor_value"))))
        advance = x["page1_kept"] & ~(x["ended_by_failure"] & hit_seq.isNull())
        new_c = F.when(advance, x["page1_first_id"]).otherwise(c)
        new_at = F.when(advance, x["page1_captured_at"]).otherwise(acc["updated_at"])
        rec = F.struct(x["run_id"].alias("run_id"), x["started_at"].alias("started_at"), c.alias("cursor_in_force"),
                       hit_seq.alias("hit_seq"), new_c.alias("new_cursor"), new_at.alias("new_cursor_at"))
        return F.struct(new_c.alias("cursor"), new_at.alias("updated_at"), F.array_append(acc["out"], rec).alias("out"))

    return rows.select(*PAIR, F.inline(F.aggregate("runs", init, step)["out"]))


def last_cursors(per_run: DataFrame) -> DataFrame:
    """Cursor of each pair after its last run, and the number of runs."""
    last = F.max_by(F.struct("new_cursor", "new_cursor_at"), F.struct("started_at", "run_id"))
    return (per_run.groupBy(*PAIR).agg(last.alias("_l"), F.count("*").alias("n_runs"))
            .select(*PAIR, F.col("_l")["new_cursor"].alias("last_seen_item_id"), F.col("_l")["new_cursor_at"].alias("updated_at"), "n_runs"))


def delta_collection(pages: DataFrame | None, cursors: DataFrame, facts: DataFrame | None = None,
                     materialize=lambda df: df) -> dict[str, DataFrame]:
    """Delta collection over every run of ``pages``, or of their :func:`page_facts` if given.

    Returns ``pages`` (page summaries), ``runs`` (run summaries with cursor in force and hit),
    ``kept_pages`` (page keys whose items are collected), ``items`` (item rows of kept pages)
    and ``cursors`` (final per pair).  ``materialize`` (for example a checkpoint) is applied to
    the small per-run result, which every output depends on.
    """
    facts = page_facts(pages) if facts is None else facts
    summary = facts.drop("entries", "body_head")
    runs = run_summary(summary)
    trimmed = trimmed_pages(summary, runs)
    items = fact_items(facts.join(trimmed.select(*PAGE_KEY), PAGE_KEY, "left_semi"))
    stretches = materialize(run_stretches(runs, cursors))
    possible = possible_cursors(stretches).withColumnRenamed("run_id", "_run")
    hits = (items.select("run_id", "page_seq", "id").join(possible, (F.col("run_id") == F.col("_run")) & (F.col("id") == F.col("cursor_value")))
            .groupBy("run_id", "cursor_value").agg(F.min("page_seq").alias("hit_seq")))
    per_run = materialize(carry_cursors(stretches, hits))
    runs_out = runs.join(per_run.drop(*PAIR, "started_at"), "run_id", "left")
    kept = (trimmed.join(per_run.select("run_id", "hit_seq"), "run_id")
            .filter(F.col("hit_seq").isNull() | (F.col("page_seq") <= F.col("hit_seq")))
            .select(*PAGE_KEY, *PAIR))
    kept_items = items.join(kept.select(*PAGE_KEY), PAGE_KEY, "left_semi")
    return {"pages": summary, "runs": runs_out, "kept_pages": kept, "items": kept_items, "cursors": last_cursors(per_run)}


def final_cursor_table(cursors: DataFrame, final: DataFrame) -> DataFrame:
    """Cursor per pair after all runs; pairs without runs keep their stored cursor."""
    return (initial_cursors(cursors).join(final.withColumnsRenamed(
        {"last_seen_item_id": "_new", "updated_at": "_new_at"}), PAIR, "full")
        .select(*PAIR, F.when(F.col("n_runs").isNotNull(), F.col("_new")).otherwise(F.col("last_seen_item_id"))
                .alias("last_seen_item_id"),
                F.when(F.col("n_runs").isNotNull(), F.col("_new_at")).otherwise(F.col("updated_at"))
                .alias("updated_at")))


def delta_pages(pages: DataFrame | None, cursors: DataFrame, max_pages: int = 10, facts: DataFrame | None = None) -> DataFrame:
    """Pages of each run up to and including the first holding the stored cursor (the cursor
    is not carried between runs here); no cursor or no hit keeps every page.  Page rows and item
    ids both come from the page facts: stored ``facts`` save reading the payloads again."""
    facts = (page_facts(pages) if facts is None else facts).filter(~F.col("failed") & F.col("page_seq").between(1, max_pages))
    ids = fact_items(facts).select(*PAGE_KEY, *PAIR, "id").filter(F.col("id").isNotNull())
    cur = initial_cursors(cursors).filter(F.col("last_seen_item_id").isNotNull())
    hit_pages = (ids.join(cur, [ids.brand_id == cur.brand_id, ids.category_id == cur.category_id,
                                ids.id == cur.last_seen_item_id], "left_semi")
                 .groupBy("run_id").agg(F.min("page_seq").alias("hit_seq")))
    return (facts.select(*PAGE_KEY, *PAIR).join(hit_pages, "run_id", "left")
            .filter(F.col("hit_seq").isNull() | (F.col("page_seq") <= F.col("hit_seq")))
            .select(*PAGE_KEY, *PAIR, F.coalesce(F.col("page_seq") == F.col("hit_seq"), F.lit(False)).alias("hit")))


def advance_cursor(pages: DataFrame | None, cursors: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Next cursor per pair from the latest run only: the first id of its page 1, held when
    the run had a failed page or page 1 is missing or empty.  A stored :func:`page_summary` saves
    reading the payloads again."""
    summary = page_summary(pages) if summary is None else summary
    latest = (run_summary(summary).groupBy(*PAIR)
              .agg(F.max_by(F.struct("run_id", "any_failed", "page1_kept", "page1_first_id", "page1_captured_at"),
                            F.struct("started_at", "run_id")).alias("r")))
    page1_ok = summary.filter((F.col("page_seq") == 1) & ~F.col("failed") & (F.col("item_count") > 0)).select(
        "run_id", F.col("first_id").alias("_id"), F.col("captured_at").alias("_at"))
    latest = latest.select(*PAIR, F.col("r")["run_id"].alias("run_id"), F.col("r")["any_failed"].alias("any_failed"))
    moved = latest.join(page1_ok, "run_id", "left").filter(~F.col("any_failed") & F.col("_at").isNotNull())
    return (initial_cursors(cursors).join(latest.select(*PAIR), PAIR, "full")
            .join(moved.select(*PAIR, "_id", "_at"), PAIR, "left")
            .select(*PAIR, F.when(F.col("_at").isNotNull(), F.col("_id")).otherwise(F.col("last_seen_item_id"))
                    .alias("last_seen_item_id"),
                    F.coalesce(F.col("_at"), F.col("updated_at")).alias("updated_at")))


def latest_runs(runs: DataFrame, key: list[str]) -> DataFrame:
    """The run with the latest start per key (ties: larger run id)."""
    return (runs.groupBy(*key).agg(F.max(F.struct("started_at", "run_id")).alias("_r"))
            .select(*key, F.col("_r")["run_id"].alias("run_id")))


def quarantine_rows(facts: DataFrame) -> DataFrame:
    """Failed pages with their outcome and the start of their body, from page facts."""
    outcome = (F.when(F.col("status") == 403, "blocked").when(F.col("status") == 429, "rate_limited")
               .when(F.col("status") == 401, "unauthorised").when(F.col("status") != 200, "error")
               .otherwise("malformed"))
    return facts.filter("failed").select(F.lit("catalog").alias("feed"), "run_id", *PAIR, "captured_at", "page_seq",
                                         "page", "status", outcome.alias("outcome"), "body_head")
