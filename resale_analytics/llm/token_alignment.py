"""How the tokens of two tokenizers cover the same text, and which tokens go together across a corpus.

Documents are aligned block by block.  Neither tokenizer joins text across the start of a spaced word,
so each task aligns every distinct chunk between such starts once.  All distinct pairs of overlapping
tokens get numbers from minimal perfect hashes; blocks add their pairs to dense vectors of counts,
which are summed in a tree.  A second pass aligns the blocks again from their token ids and looks the
counts up.  Pairs are spread over shards by the second token, so one shard knows all partners of a token.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.llm import perfect_hash
from resale_analytics.llm.piece_codec import MARKER, MODEL_FILE, words_stand_alone
from resale_analytics.llm.tables import read_table, written

BYTE_FILE = "byte_bpe_50k.json"
#: How byte-level vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text in a block, and documents split at once.
BLOCK_BYTES, SLICE_ROWS = 4 << 20, 200
#: Blocks in a file.  Writers and readers hold many rows at once, and a block's row takes several megabytes.
FILE_BLOCKS = 8
#: Blocks that a task of the second pass gets on average, however large the corpus is.
TASK_BLOCKS = 2
#: Chunks and their characters that a task remembers; it starts a new table beyond either.
TABLE_CHUNKS, TABLE_CHARACTERS = 250_000, 16 << 20
#: New chunks aligned in one go.
CHUNKS_A_CALL = 2000
#: Shards of the pairs.  With two vocabularies of 50,000 a shard holds ten million pairs at the very most.
SHARDS = 256
#: Blocks that one vector of counts is made from, and vectors that are added up at once.
TEAM, FAN_IN = 64, 16
#: A chunk after its blank, where a blank follows white space somewhere in the text.
CHUNK = re.compile(r"\s+\S*(?:(?! )\s+\S*)*")
SPACED = re.compile(r"\s ")


class Links(NamedTuple):
    """Overlapping tokens, by place, and the ends of bytes where tokens of both sides end."""
    a: np.ndarray
    b: np.ndarray
    ends: np.ndarray
    common: np.ndarray


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Links:
    """Links between two ways to cut the same bytes, given the bytes of each token.

    Every stretch between two neighbouring ends, whichever side has them, belongs to one token of
    each side, and to a different pair than all other stretches.
    """
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    both = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    again = np.r_[False, both[1:] == both[:-1]]
    ends = both[~again[:len(both)]]
    return Links(np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends), ends, both[again[:len(both)]])


class TokenSizes(NamedTuple):
    """Bytes of every token of both vocabularies."""
    a: np.ndarray
    b: np.ndarray


class ChunkLinks(NamedTuple):
    """Links of a run of chunks, both ids in one number, with the chunk of each; and the groups of each chunk."""
    pairs: np.ndarray
    chunk: np.ndarray
    n_groups: np.ndarray


def chunk_links(a: np.ndarray, b: np.ndarray, b_counts: np.ndarray, sizes: TokenSizes) -> ChunkLinks:
    links, b_ends = align(sizes.a[a], sizes.b[b]), np.cumsum(b_counts)
    ends = np.concatenate([[0], np.cumsum(sizes.b[b])])[b_ends]
    return ChunkLinks(a[links.a].astype(np.int64) << 32 | b[links.b], np.searchsorted(b_ends, links.b, "right"),
                      np.diff(np.searchsorted(links.common, ends, "right"), prepend=0))


def byte_ranks(byte_file: str) -> dict[bytes, int]:
    """Tokens of a byte-level vocabulary as bytes, in the order in which they are merged."""
    with open(byte_file, encoding="utf-8") as f:
        model = json.load(f)["model"]
    # Such vocabularies show the bytes that aren't printable in Latin-1 as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    merged = ("".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"])
    if any(model["vocab"][token] != 256 + i for i, token in enumerate(merged)):
        raise ValueError(f"{byte_file}: ids don't follow the order of merges")
    return {bytes(shown[c] for c in token): i for token, i in model["vocab"].items() if i < 256 + len(model["merges"])}


class Vocabularies:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        ranks = byte_ranks(byte_file)
        self.a = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        if not words_stand_alone(self.b):
            raise ValueError(f"{piece_file}: pieces cross word starts, so chunks can't be aligned alone")
        self.a_bytes = sorted(ranks, key=ranks.__getitem__)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARKER, " ").encode() for i, p in enumerate(pieces)]
        self.token_sizes = TokenSizes(*(np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes)))
        # Each id as text with what follows it: more tokens of its side, or the end of that side in its group.
        self.names = [f"{i}{mark}" for side, end in ((self.a_bytes, "|"), (self.b_bytes, ";")) for mark in (",", end) for i in range(len(side))]
        self.name_sizes = np.array([len(n) for n in self.names])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text that starts with a blank; the second library puts that blank there itself."""
        b = self.b.encode(text[1:]) if len(text) > 1 else [self.b.piece_to_id(MARKER)]
        return np.array(self.a.encode_ordinary(text), np.int32), np.array(b, np.int32)

    def give_back(self, a: np.ndarray, b: np.ndarray, data: bytes) -> bool:
        """Whether the ids of both sides stand for these bytes."""
        return all(b"".join(map(side.__getitem__, ids.tolist())) == data for side, ids in ((self.a_bytes, a), (self.b_bytes, b)))

    def group_texts(self, a: np.ndarray, b: np.ndarray, links: Links, ends: np.ndarray) -> list[str]:
        """Groups up to each of the ``ends`` in bytes as text, a semicolon after each."""
        closing = np.searchsorted(links.ends, links.common)
        last = [np.zeros(len(ids), bool) for ids in (a, b)]
        last[0][links.a[closing]], last[1][links.b[closing]] = True, True
        group = [np.cumsum(x) - x for x in last]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        names = np.concatenate([a + len(self.a_bytes) * last[0], 2 * len(self.a_bytes) + b + len(self.b_bytes) * last[1]])[order]
        text, sizes = "".join(map(self.names.__getitem__, names.tolist())), np.cumsum(self.name_sizes[names])
        tokens = [np.searchsorted(np.cumsum(s[ids]), ends, "right") for s, ids in zip(self.token_sizes, (a, b))]
        at = [0, *sizes[tokens[0] + tokens[1] - 1].tolist()]
        return [text[i:j] for i, j in zip(at, at[1:])]


@functools.cache
def vocabularies(byte_file: str, piece_file: str) -> Vocabularies:
    """Loaded once in each Python process, whose tasks share it."""
    return Vocabularies(byte_file, piece_file)


class ChunkTable:
    """Token ids and groups of every distinct chunk; a chunk that either side can't give back has none."""

    def __init__(self, vocabularies: Vocabularies):
        self.vocabularies = vocabularies
        self.start()

    def start(self) -> None:
        self.numbers: dict[str, int] = {}
        self.characters = 0
        # Ids as 32-bit numbers in bytes: small, and nothing for the garbage collector to visit.
        self.a_ids: list[bytes] = []
        self.b_ids: list[bytes] = []
        self.groups: list[str] = []
        self.odd: set[int] = set()

    def is_full(self) -> bool:
        return len(self.numbers) > TABLE_CHUNKS or self.characters > TABLE_CHARACTERS

    def learn(self, chunks: list[str]) -> None:
        joins = [c for c in chunks if c and not c[-1].isspace()]  # others only stand at the end of a text
        for i in range(0, len(joins), CHUNKS_A_CALL):
            self.add(joins[i:i + CHUNKS_A_CALL])
        for c in chunks:
            if not c or c[-1].isspace():
                self.add([c])

    def add(self, chunks: list[str]) -> None:
        text = " " + " ".join(chunks)
        a, b = self.vocabularies.encode(text)
        if self.vocabularies.give_back(a, b, text.encode()):
            ends = np.cumsum([len(c.encode()) + 1 for c in chunks])
            links = align(*(s[ids] for s, ids in zip(self.vocabularies.token_sizes, (a, b))))
            groups = self.vocabularies.group_texts(a, b, links, ends)
            at = [[0, *(4 * np.searchsorted(np.cumsum(s[ids]), ends, "right")).tolist()] for s, ids in zip(self.vocabularies.token_sizes, (a, b))]
            a, b = a.tobytes(), b.tobytes()
            self.a_ids += [a[i:j] for i, j in zip(at[0], at[0][1:])]
            self.b_ids += [b[i:j] for i, j in zip(at[1], at[1][1:])]
        elif len(chunks) > 1:
            self.add(chunks[:len(chunks) // 2])
            self.add(chunks[len(chunks) // 2:])
            return
        else:
            groups = [""]
            self.a_ids.append(b"")
            self.b_ids.append(b"")
            self.odd.add(len(self.groups))
        self.numbers.update(zip(chunks, range(len(self.groups), len(self.groups) + len(chunks))))
        self.groups += groups
        self.characters += len(text)

    def split(self, text: str | None) -> list[str]:
        """Chunks of a text with a blank before it, each without its first blank."""
        if not text:
            return []
        return [c[1:] for c in CHUNK.findall(" " + text)] if text[0].isspace() or SPACED.search(text) else text.split(" ")


def packed(numbers: np.ndarray) -> bytes:
    return numbers.astype(np.int32).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int32)


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each stretch; stretches may be empty."""
    total, ends = np.concatenate([[0], np.cumsum(values)]), np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class Block:
    """Documents of a block as numbers of chunks, and the token ids of its distinct chunks."""

    def __init__(self) -> None:
        self.ids: list[object] = []
        self.groups: list[str] = []
        self.chunks: list[np.ndarray] = []
        self.size = 0

    def add(self, table: ChunkTable, ids: list[object], texts: list[str | None]) -> None:
        split = [table.split(t) for t in texts]
        table.learn(list({c for chunks in split for c in chunks if c not in table.numbers}))
        for chunks in split:
            numbers = list(map(table.numbers.__getitem__, chunks))
            if not table.odd.isdisjoint(numbers):
                numbers = []
            groups = "".join(map(table.groups.__getitem__, numbers))[:-1]
            self.groups.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            self.chunks.append(np.array(numbers, np.int32))
        self.ids += ids
        self.size += sum(len(t or "") for t in texts)

    def row(self, number: int, table: ChunkTable, id_type: pa.DataType) -> pa.RecordBatch:
        used, chunks = np.unique(np.concatenate(self.chunks), return_inverse=True)
        a, b = ([side[n] for n in used.tolist()] for side in (table.a_ids, table.b_ids))
        a_sizes, b_sizes = (np.array([len(i) // 4 for i in side], np.int32) for side in (a, b))
        a, b = b"".join(a), b"".join(b)
        links = chunk_links(unpacked(a), unpacked(b), b_sizes, table.vocabularies.token_sizes)
        pairs, place = np.unique(links.pairs, return_inverse=True)
        counts = np.bincount(place, np.bincount(chunks, minlength=len(used))[links.chunk], len(pairs)).astype(np.int64)
        shard = pair_shard(pairs)
        order = np.argsort(shard, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(shard[order]) != 0]) if len(order) else order
        offsets = pa.array(np.r_[starts, len(order)].astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v[order])) for v in (pairs, counts)]
        counted = pa.StructArray.from_arrays([pa.array(shard[order][starts].astype(np.int32)), *lists], names=["shard", "pairs", "counts"])
        columns = [pa.array([number]), pa.array([self.ids], pa.list_(id_type)), pa.array([self.groups]),
                   *(pa.array([x], pa.binary()) for x in (packed(np.array([len(c) for c in self.chunks])), packed(chunks), a, packed(a_sizes), b, packed(b_sizes))),
                   pa.ListArray.from_arrays(pa.array([0, len(counted)], pa.int32()), counted)]
        return pa.RecordBatch.from_arrays(columns, names=["block", "ids", "groups", "sizes", "chunks", "a_ids", "a_sizes", "b_ids", "b_sizes", "counted"])


def pair_shard(pairs: np.ndarray) -> np.ndarray:
    return (pairs & 0xFFFFFFFF) % SHARDS


def index_pairs(table: pa.Table) -> pa.Table:
    """Numbers the distinct pairs of a shard; they are kept in that order to verify what is looked up."""
    pairs = table["pair"].to_numpy()
    levels, ordered = perfect_hash.build(pairs), np.empty(len(pairs), np.int64)
    ordered[perfect_hash.find(levels, pairs)] = pairs
    return pa.table({"shard": table["shard"][:1], "levels": pa.array([levels], pa.list_(pa.binary())), "known": [ordered.tobytes()]})


def places(pairs: np.ndarray, shard: pa.Table) -> np.ndarray:
    """Numbers of pairs in their shard."""
    at = perfect_hash.find(shard["levels"][0].as_py(), pairs)
    if not np.array_equal(np.frombuffer(shard["known"][0].as_py(), np.int64)[at], pairs):
        raise ValueError("a pair is missing from the hash of its shard")
    return at


def tally(blocks: pa.Table, shard: pa.Table) -> pa.Table:
    """Vector of counts of a shard's pairs over some blocks."""
    pairs, counts = (blocks[c].combine_chunks().flatten().to_numpy() for c in ("pairs", "counts"))
    total = np.zeros(len(shard["known"][0].as_py()) // 8, np.int64)
    np.add.at(total, places(pairs, shard), counts)
    return pa.table({"shard": blocks["shard"][:1], "team": blocks["team"][:1], "totals": [total.tobytes()]})


def add_up(vectors: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(v, np.int64) for v in vectors["totals"].to_pylist()], axis=0)
    return pa.table({"shard": vectors["shard"][:1], "team": vectors["parent"][:1], "totals": [total.tobytes()]})


def look_up(blocks: pa.Table, shard: pa.Table) -> pa.Table:
    """For each block the corpus-wide count of its pairs, in their order, and whether the second token has none more frequent."""
    known, totals = (np.frombuffer(shard[c][0].as_py(), np.int64) for c in ("known", "totals"))
    token = (known & 0xFFFFFFFF) // SHARDS
    most = np.zeros(int(token.max()) + 1, np.int64)
    np.maximum.at(most, token, totals)
    lists = blocks["pairs"].combine_chunks()
    pairs, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1]
    at = places(pairs, shard)
    found = {"totals": totals[at], "best": totals[at] == most[token[at]]}
    return pa.table({"block": blocks["block"], "shard": blocks["shard"], **{c: pa.array([x.tobytes() for x in np.split(v, ends)], pa.binary()) for c, v in found.items()}})


def with_shards(blocks: DataFrame, shards: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Calls ``function`` with the pairs that a team of blocks has in a shard, and that shard's row."""
    teams = blocks.select(F.col("shard").alias("of_shard"), F.col("team").alias("of_team")).distinct()
    shards = shards.join(teams, F.col("shard") == F.col("of_shard")).drop("shard")
    return blocks.groupBy("shard", "team").cogroup(shards.groupBy("of_shard", "of_team")).applyInArrow(function, schema)


def corpus_counts(pairs: DataFrame, teams: int) -> DataFrame:
    """A row for each shard with its hash, its pairs, and their counts over all blocks."""
    distinct = pairs.select("shard", F.explode("pairs").alias("pair")).distinct()
    hashes = written(distinct.groupBy("shard").applyInArrow(index_pairs, "shard int, levels array<binary>, known binary"), "pair_hashes")
    vectors = with_shards(pairs, hashes, tally, "shard int, team int, totals binary")
    while teams > 1:
        teams = -(-teams // FAN_IN)
        vectors = (vectors.withColumn("parent", F.floor(F.col("team") / FAN_IN).cast("int")).groupBy("shard", "parent")
                   .applyInArrow(add_up, "shard int, team int, totals binary"))
    return written(hashes.join(vectors.drop("team"), "shard"), "pair_counts")


def aligned_blocks(docs: DataFrame, byte_file: str, piece_file: str, id_col: str, text_col: str) -> DataFrame:
    id_type = docs.schema[id_col].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, block, number = ChunkTable(vocabularies(byte_file, piece_file)), Block(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in (batch.slice(i, SLICE_ROWS) for i in range(0, batch.num_rows, SLICE_ROWS)):
                block.add(table, *(c.to_pylist() for c in rows.columns))
                if block.size > BLOCK_BYTES:
                    yield block.row(number, table, rows.schema.types[0])
                    block, number = Block(), number + 1
                    if table.is_full():
                        table.start()
        if block.ids:
            yield block.row(number, table, rows.schema.types[0])

    return docs.select(id_col, text_col).mapInArrow(blocks, f"""block long, ids array<{id_type}>, groups array<string>, sizes binary, chunks binary,
        a_ids binary, a_sizes binary, b_ids binary, b_sizes binary, counted array<struct<shard: int, pairs: array<long>, counts: array<long>>>""")


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How both tokenizers cut each text, with a blank before it, and how usual that is in the corpus.

    ``n_a`` and ``n_b`` count the tokens; they are cut into ``n_groups`` where tokens of both sides
    end, and ``n_links`` pairs of tokens overlap.  A pair's count is the number of links it has in all
    texts: ``count_sum`` adds it up over the links, and ``n_best`` counts the links whose second token
    has no more frequent partner.  ``groups_sha256`` digests the groups as ``a1,a2|b1;a3|b2``.
    Texts that are null or empty, or that either side can't give back unchanged, have no tokens: their
    numbers are 0 and the digest is empty.  Each row gives one row; ids may repeat or be null.
    """
    sizes = Vocabularies(byte_file, piece_file).token_sizes
    blocks = written(aligned_blocks(docs, byte_file, piece_file, id_col, text_col), "aligned_blocks", maxRecordsPerFile=FILE_BLOCKS)
    n_blocks = blocks.count()
    teams, tasks = (-(-n_blocks // size) or 1 for size in (TEAM, TASK_BLOCKS))
    pairs = blocks.select("block", F.pmod(F.xxhash64("block"), F.lit(teams)).cast("int").alias("team"), F.inline("counted"))
    found = with_shards(pairs, corpus_counts(pairs, teams), look_up, "block long, shard int, totals binary, best binary")
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def align_again(block: pa.Table, parts: pa.Table) -> pa.Table:
        data = {c: unpacked(block[c][0].as_py()) for c in ("sizes", "chunks", "a_ids", "a_sizes", "b_ids", "b_sizes")}
        links = chunk_links(data["a_ids"], data["b_ids"], data["b_sizes"], sizes)
        parts = parts.sort_by("shard")
        totals, best = (np.frombuffer(b"".join(parts[c].to_pylist()), t) for c, t in (("totals", np.int64), ("best", bool)))
        pairs, place = np.unique(links.pairs, return_inverse=True)
        at = np.argsort(np.argsort(pair_shard(pairs), kind="stable"))[place]  # the block listed its pairs by shard
        per_chunk = np.bincount(links.chunk, minlength=len(data["b_sizes"]))
        of_chunks = [data["a_sizes"], data["b_sizes"], links.n_groups, per_chunk, sums(best[at], per_chunk), sums(totals[at], per_chunk)]
        return pa.Table.from_arrays([block["ids"].combine_chunks().flatten(), *(pa.array(sums(v[data["chunks"]].astype(np.int64), data["sizes"])) for v in of_chunks),
                                     block["groups"].combine_chunks().flatten()], names=[id_col, *names, "groups_sha256"])

    id_type = docs.schema[id_col].dataType.simpleString()
    own, found = (side.repartition(tasks, "block") for side in (blocks.drop("counted"), found))
    return (own.groupBy("block").cogroup(found.groupBy("block"))  # one block at a time, however many a task has
            .applyInArrow(align_again, f"`{id_col}` {id_type}, {', '.join(f'{n} long' for n in names)}, groups_sha256 string"))


def alignment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alignment of every text of the ``documents`` table; the tokenizers lie in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, base_dir, "documents"), os.path.join(folder, BYTE_FILE), os.path.join(folder, MODEL_FILE))
