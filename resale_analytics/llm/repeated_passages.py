"""Removal of passages that already stand in an earlier document.

A byte goes when a string of 50 bytes around it also occurs in a document with a smaller id.
Suffix arrays find these strings.  So that no pair of shards has to be compared as a whole, text is
dealt out by content: each 50-byte string is named by the smallest hash of the 24-byte strings in
it.  Equal strings have equal names, and neighbours mostly share one, so they travel together as a
stretch.  Names that occur in one document only are dropped first, which leaves the repeated part
of the corpus.  Every shard of stretches is then sorted in blocks, and the sorted blocks are merged
by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.llm.byte_grams import KeyTable
from resale_analytics.llm.suffix_arrays import common_prefixes, suffix_order
from resale_analytics.llm.tables import read_table, written
from resale_analytics.llm.text_arrays import BASE, INVERSE, powers, scrambled, text_bytes

#: Bytes of a repeated string, and of the strings that name it.
LENGTH, NAME = 50, 24
#: Depth to which suffixes are sorted; a little more than the length keeps ties rare.
DEPTH = 64
#: Text in a pack of documents, text per shard of the corpus, and bytes sorted at once.
PACK_BYTES, SHARD_BYTES, BLOCK_BYTES = 4 << 20, 6 << 20, 8 << 20
#: Text whose stretches are found at once, and the most strings in a stretch.
SLICE_BYTES, RUN = 64 << 10, 100
#: Stands for a null id: no document comes after it.
LAST = np.iinfo(np.int64).max


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring 50-byte strings with one name: first start, number, name, and a hash of their bytes."""
    # A few documents at a time, so that the arrays stay in the processor's cache.
    cuts = np.unique(np.r_[0, np.searchsorted(offsets, np.arange(SLICE_BYTES, len(data), SLICE_BYTES)), len(offsets) - 1])
    longest = int(np.diff(offsets[cuts]).max(initial=0))
    up, back, table = powers(BASE, longest), powers(INVERSE, longest), scrambled(np.arange(1, 257, dtype=np.uint64))
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if offsets[b] - offsets[a] >= LENGTH:
            found = _stretches(table[data[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a], up, back)
            parts.append((found[0] + offsets[a], *found[1:]))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _stretches(values: np.ndarray, offsets: np.ndarray, up: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, ...]:
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    name = scrambled((sums[NAME:] - sums[:-NAME]) * back[:n - NAME + 1])
    width, wanted = 1, LENGTH - NAME + 1
    while width < wanted:
        step = min(width, wanted - width)
        name, width = np.minimum(name[:-step], name[step:]), width + step
    lengths = np.diff(offsets)
    whole = np.maximum(lengths - LENGTH + 1, 0)
    inside = np.repeat(np.tile([True, False], len(lengths)), np.stack([whole, lengths - whole], axis=1).reshape(-1))[:len(name)]
    same = inside[1:] & inside[:-1] & (name[1:] == name[:-1])
    starts = np.flatnonzero(inside & ~np.r_[False, same])
    counts = np.flatnonzero(inside & ~np.r_[same, False]) + 1 - starts
    # Text that repeats itself has long runs; they are cut into parts.
    n_parts = -(-counts // RUN)
    part = np.arange(n_parts.sum()) - np.repeat(np.cumsum(n_parts) - n_parts, n_parts)
    starts, counts = np.repeat(starts, n_parts) + RUN * part, np.minimum(np.repeat(counts, n_parts) - RUN * part, RUN)
    ends = starts + counts + LENGTH - 1
    return starts, counts, name[starts], scrambled((sums[ends] - sums[starts]) * back[starts] + counts.astype(np.uint64))


def by_shard(name: np.ndarray, shards: int) -> np.ndarray:
    """The shard of a name, then the name's lower half."""
    return (((name >> np.uint64(32)) % np.uint64(shards)) << np.uint64(32)) | (name & np.uint64(0xFFFFFFFF))


def numbers(column: pa.ChunkedArray, row: int, kind: type) -> np.ndarray:
    return np.frombuffer(column[row].as_buffer(), kind)


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of all given stretches, one after the other."""
    ends = np.cumsum(lengths)
    return data[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def packed(docs: DataFrame, shards: int) -> DataFrame:
    """Documents in packs of compressed text, each with the names of its stretches by shard.

    A name is listed twice where several documents of the pack have it.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size, squeeze = TaskContext.get().partitionId() << 32, [], 0, zstandard.ZstdCompressor(level=5)

        def flush() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).sort_by("doc_id").combine_chunks()  # null ids last
            data, offsets = text_bytes(rows.column(1).combine_chunks())
            starts, _, name, _ = stretches(data, offsets)
            name = by_shard(name, shards)
            order = np.argsort(name)
            name, document = name[order], np.searchsorted(offsets, starts, side="right")[order]
            first = np.flatnonzero(np.r_[True, name[1:] != name[:-1]][:len(name)])
            several = np.minimum.reduceat(document, first) < np.maximum.reduceat(document, first) if len(first) else np.zeros(0, bool)
            listed = np.repeat(name[first], 1 + several)
            cuts = np.searchsorted(listed, np.arange(shards + 1, dtype=np.uint64) << np.uint64(32))
            names = [listed[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            ids = rows.column(0).fill_null(LAST).to_numpy()
            return pa.RecordBatch.from_pydict({"pack": pa.array([number], pa.int64()), "ids": [ids.tobytes()], "offsets": [offsets.tobytes()],
                                               "body": [squeeze.compress(data.tobytes())], "names": pa.array([names], pa.list_(pa.binary()))})

        for batch in batches:
            for rows in (batch.slice(i, 100) for i in range(0, batch.num_rows, 100)):
                held.append(rows)
                size += int(text_bytes(rows.column(1))[1][-1])
                if size >= PACK_BYTES:
                    yield flush()
                    number, held, size = number + 1, [], 0
        if held:
            yield flush()

    return docs.mapInArrow(pack, "pack long, ids binary, offsets binary, body binary, names array<binary>")


def shared_names(rows: pa.Table) -> pa.Table:
    """The names of one shard that more than one document has, by pack."""
    lists = [numbers(rows["names"], i, np.uint32) for i in range(rows.num_rows)]
    every = np.sort(np.concatenate(lists))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    places = [np.minimum(np.searchsorted(shared, x), max(0, len(shared) - 1)) for x in lists]
    kept = [np.unique(x[shared[at] == x]).tobytes() if len(shared) else b"" for x, at in zip(lists, places)]
    return pa.table({"pack": rows["pack"], "shard": rows["shard"], "names": pa.array(kept, pa.binary())}).filter(pa.array([len(k) > 0 for k in kept]))


def opened(pack: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, text starts and bytes of a pack."""
    data = zstandard.ZstdDecompressor().decompress(pack["body"][0].as_py())
    return numbers(pack["ids"], 0, np.int64), numbers(pack["offsets"], 0, np.int64), np.frombuffer(data, np.uint8)


def smallest_documents(text: np.ndarray, starts: np.ndarray, counts: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorts a block of stretches: the places of its distinct strings in order, each one's smallest
    document, and for every string its place among the distinct ones."""
    order = suffix_order(text, DEPTH)
    shared = common_prefixes(text, order, starts, DEPTH)[order]
    owner = np.full(len(text), -1)
    at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    owner[at] = np.repeat(np.arange(len(starts)), counts)
    group, own = np.cumsum(shared < LENGTH), owner[order]
    order, group, own = order[own >= 0], group[own >= 0], own[own >= 0]  # strings that end inside their stretch
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    place = np.zeros(len(text), np.int64)
    place[order] = np.cumsum(np.r_[False, group[1:] != group[:-1]])
    return order[first], np.minimum.reduceat(documents[own], first), place[at]


def match(rows: pa.Table) -> pa.Table:
    """For the stretches of one shard, the smallest document of every 50-byte string in them.

    Returns to each pack its stretches' hashes and, per stretch, runs of strings with one smallest
    document.
    """
    hashes, counts, documents = (np.concatenate([numbers(rows[c], i, k) for i in range(rows.num_rows)])
                                 for c, k in (("hashes", np.uint64), ("counts", np.uint8), ("documents", np.int64)))
    counts, unpack = counts.astype(np.int64), zstandard.ZstdDecompressor()
    text = np.concatenate([np.frombuffer(unpack.decompress(b.as_py()), np.uint8) for b in rows["body"]])
    lengths = counts + LENGTH - 1
    starts = np.cumsum(lengths) - lengths
    _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
    least = np.full(len(first), LAST)
    np.minimum.at(least, same, documents)
    starts, counts, lengths = starts[first], counts[first], lengths[first]

    blocks, at = [], np.cumsum(lengths) // BLOCK_BYTES
    for b in np.unique(at):
        use = np.flatnonzero(at == b)
        part = gather(text, starts[use], lengths[use])
        found, document, place = smallest_documents(part, np.cumsum(lengths[use]) - lengths[use], counts[use], least[use])
        strings = np.lib.stride_tricks.sliding_window_view(part, LENGTH)[found] if len(np.unique(at)) > 1 else None
        blocks.append([None if strings is None else np.ascontiguousarray(strings).view(f"V{LENGTH}").reshape(-1), document, place])
    for i, (own, document, _) in enumerate(blocks):
        for other, theirs, _ in blocks[i + 1:]:
            # Both are sorted: each string of one block is looked up in the other.
            spot = np.minimum(np.searchsorted(other.view(f"S{LENGTH}"), own.view(f"S{LENGTH}")), len(other) - 1)
            hit = np.flatnonzero(other[spot] == own)
            both = np.minimum(document[hit], theirs[spot[hit]])
            document[hit], theirs[spot[hit]] = both, both

    value = np.concatenate([document[place] for _, document, place in blocks])
    begins = np.cumsum(counts) - counts
    change = np.r_[True, value[1:] != value[:-1]]
    change[begins] = True
    runs = np.flatnonzero(change)
    sizes, values = np.diff(np.r_[runs, len(value)]), value[runs]
    run_of = np.searchsorted(runs, np.r_[begins, len(value)])
    out, row = [], 0
    for i in range(rows.num_rows):
        own = same[row:row + len(numbers(rows["counts"], i, np.uint8))]
        row += len(own)
        n = np.diff(run_of)[own]
        pick = np.repeat(run_of[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        out.append([numbers(rows["hashes"], i, np.uint64).tobytes(), n.astype(np.int32).tobytes(), sizes[pick].astype(np.int32).tobytes(), values[pick].tobytes()])
    return pa.table({"pack": rows["pack"], **{c: pa.array(v, pa.binary()) for c, v in zip(("hashes", "n_runs", "sizes", "documents"), zip(*out))}})


def clean(pack: pa.Table, found: pa.Table) -> pa.Table:
    """The documents of a pack without the strings that an earlier document has."""
    ids, offsets, data = opened(pack)
    edges = np.zeros(len(data) + 1, np.int32)
    if found.num_rows:
        hashes, n, sizes, documents = (np.concatenate([numbers(found[c], i, k) for i in range(found.num_rows)])
                                       for c, k in (("hashes", np.uint64), ("n_runs", np.int32), ("sizes", np.int32), ("documents", np.int64)))
        first_run = np.cumsum(n) - n
        starts, _, _, own = stretches(data, offsets)
        at = KeyTable(hashes).find(own)
        starts, at = starts[at >= 0], at[at >= 0]
        n = n[at]
        run = np.repeat(first_run[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
        ahead = np.cumsum(sizes) - sizes
        begin = np.repeat(starts, n) + ahead[run] - np.repeat(ahead[first_run[at]], n)
        earlier = documents[run] < ids[np.searchsorted(offsets, begin, side="right") - 1]
        np.add.at(edges, begin[earlier], 1)
        np.add.at(edges, begin[earlier] + sizes[run][earlier] + LENGTH - 1, -1)
    gone = np.cumsum(edges[:-1]) > 0
    opens = gone & ~np.r_[False, gone[:-1]][:len(gone)]
    full = offsets[:-1][offsets[1:] > offsets[:-1]]
    opens[full] = gone[full]
    removed, spans = (np.r_[0, np.cumsum(x)] for x in (gone, opens))
    kept = data[~gone]
    ends = offsets - removed[offsets]
    return pa.table({"doc_id": pa.array(ids, pa.int64(), mask=ids == LAST), "n_bytes": np.diff(offsets), "n_removed": np.diff(removed[offsets]),
                     "n_spans": np.diff(spans[offsets]), "kept": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [
                         None, pa.py_buffer(ends.astype(np.int64).tobytes()), pa.py_buffer(kept.tobytes())]).cast(pa.binary())})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and the remaining bytes (``kept``) of every document.

    Strings are compared as UTF-8 bytes, so a cut can fall inside a character.  Null texts count
    as empty.  A null id is later than all others; rows with equal ids remove nothing from each
    other.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    shards = 1 + int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES)
    packs = written(packed(docs, shards), "text_packs")
    shared = (packs.select("pack", F.posexplode("names").alias("shard", "names")).filter(F.octet_length("names") > 0)
              .groupBy("shard").applyInArrow(shared_names, "pack long, shard int, names binary"))

    def cut(pack: pa.Table, names: pa.Table) -> pa.Table:
        """The stretches of a pack whose names are shared, each distinct one once, by shard."""
        out: list[dict] = []
        if names.num_rows:
            ids, offsets, data = opened(pack)
            starts, counts, name, hashes = stretches(data, offsets)
            shard = names["shard"].to_numpy().astype(np.uint64)
            lists = [numbers(names["names"], i, np.uint32).astype(np.uint64) | (shard[i] << np.uint64(32)) for i in range(names.num_rows)]
            name = by_shard(name, shards)
            use = np.flatnonzero(KeyTable(np.concatenate(lists)).find(name) >= 0)
            # Texts lie in ascending order of their ids, so the first of equal stretches has the smallest.
            use = use[np.sort(np.unique(hashes[use], return_index=True)[1])]
            use = use[np.argsort(name[use] >> np.uint64(32), kind="stable")]
            cuts = np.searchsorted(name[use] >> np.uint64(32), np.r_[np.sort(shard), np.uint64(shards)])
            for s, a, b in zip(np.sort(shard), cuts[:-1], cuts[1:]):
                at = use[a:b]
                body, document = gather(data, starts[at], counts[at] + LENGTH - 1), ids[np.searchsorted(offsets, starts[at], side="right") - 1]
                out.append({"shard": int(s), "pack": pack["pack"][0].as_py(), "hashes": hashes[at].tobytes(), "counts": counts[at].astype(np.uint8).tobytes(),
                            "documents": document.tobytes(), "body": zstandard.compress(body.tobytes(), 5)})
        kinds = [("shard", pa.int32()), ("pack", pa.int64()), *((c, pa.binary()) for c in ("hashes", "counts", "documents", "body"))]
        return pa.Table.from_pylist(out, pa.schema(kinds))

    texts = packs.select("pack", "ids", "offsets", "body")
    cuts = (texts.groupBy("pack").cogroup(shared.withColumnRenamed("pack", "of").groupBy("of"))
            .applyInArrow(cut, "shard int, pack long, hashes binary, counts binary, documents binary, body binary"))
    found = cuts.groupBy("shard").applyInArrow(match, "pack long, hashes binary, n_runs binary, sizes binary, documents binary")
    return (texts.groupBy("pack").cogroup(found.withColumnRenamed("pack", "of").groupBy("of"))
            .applyInArrow(clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is removed from each document of ``documents``, and a digest of what remains."""
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
