"""Token ids in Parquet files made for selective reads.

Documents lie in ascending id order.  Token ids are dictionary-encoded list columns; the plain
numbers beside them are delta-encoded.  Small row groups and pages, with the page indexes that
Parquet keeps, let a reader fetch some documents, or the numbers without the tokens.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from resale_analytics.llm.tables import read_table, setting
from resale_analytics.session import fresh_output_dir

TOKENIZER_FILE = "word_bpe_49k.json"
#: Closes each document.
END_ID = 1
#: Distinct words that a task remembers; it starts a new table beyond that.
TABLE_WORDS = 500_000
#: Runs of letters that the tokenizer gets at once.
RUNS_A_CALL = 1000
#: Texts that a task encodes at once.
BATCH_ROWS = 500
#: Text in a file.
SHARD_BYTES = 64 << 20
LAYOUT = {
    "parquet.writer.version": "v2",  # its plain numbers are delta-encoded where no dictionary is used
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#token_ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}
SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, token_ids array<int>"


class WordTable:
    """Ids of whole texts.  The tokenizer never joins text across a blank or a line end, nor a letter
    with the punctuation after it, so each distinct part between them is encoded once."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.closes_run = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes_run[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # Ids as 32-bit numbers in bytes: small, quick to join, and nothing for the garbage collector to visit.
        self.words: dict[str, bytes] = {}

    def encode_runs(self, runs: list[str]) -> Iterator[bytes]:
        """Ids of runs of letters, all encoded in one call; the last id of each run is marked in the vocabulary."""
        ids = np.array(self.tokenizer.encode(" ".join(runs), add_special_tokens=False).ids, np.int32)
        ends = np.flatnonzero(self.closes_run[ids]) + 1
        if len(ends) != len(runs):  # a letter whose normal form is more than a letter
            return self.encode_each(runs)
        joined, ends = ids.tobytes(), [0, *(ends * ids.itemsize).tolist()]
        return (joined[a:b] for a, b in zip(ends, ends[1:]))

    def encode_each(self, parts: list[str]) -> Iterator[bytes]:
        return (array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch(parts, add_special_tokens=False))

    def learn(self, words: list[str]) -> None:
        split = {}
        for word in words:
            stem = word
            if not word.isalpha():
                if "<|" in word:  # may hold a special token
                    split[word] = word, ""
                    continue
                letters = word.rstrip(punctuation)
                if letters[-1:].isalpha():
                    stem = letters
            # The tokenizer lower-cases letter by letter, which only ASCII text surely shares with Python.
            split[word] = stem.lower() if stem.isascii() and not stem.islower() else stem, word[len(stem):]
        new = {p for pair in split.values() for p in pair if p not in self.words}
        runs = [p for p in new if p.isalpha()]
        for i in range(0, len(runs), RUNS_A_CALL):
            some = runs[i:i + RUNS_A_CALL]
            self.words.update(zip(some, self.encode_runs(some)))
        rest = [p for p in new if not p.isalpha()]
        self.words.update(zip(rest, self.encode_each(rest)))
        self.words.update((word, self.words[a] + self.words[b]) for word, (a, b) in split.items() if a != word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in one array, and where each text ends in it.  A null text has no ids."""
        lines = pc.replace_substring(texts.fill_null(""), "\n", " ")
        split = pc.split_pattern(lines, " ")
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.words) > TABLE_WORDS:
            self.words = {}
        self.learn([word for word in distinct if word not in self.words])
        pieces = [self.words[word] for word in distinct]
        ids = np.frombuffer(b"".join(pieces), np.int32)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // ids.itemsize
        # Each word of the texts takes the stretch of ids that belongs to it.
        word = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        shift = (np.cumsum(sizes) - sizes)[word] - ends[:-1]
        return ids[np.repeat(shift, sizes[word]) + np.arange(ends[-1])], ends[split.offsets.to_numpy()[1:]]


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids in ascending order of the document id, with each row's start inside its partition.

    A null or empty text has only the end id.  Null ids come first; rows with equal ids follow
    each other in no fixed order.  Only the id and the text are read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        table, start = WordTable(tokenizer_file), 0
        for batch in batches:
            for rows in (batch.slice(i, BATCH_ROWS) for i in range(0, batch.num_rows, BATCH_ROWS)):
                ids, text_ends = table.encode(rows.column(1))
                ids = np.insert(ids, text_ends, end_id)
                ends = np.concatenate([[0], text_ends + np.arange(1, rows.num_rows + 1)])
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), rows.column(2), pa.array(start + ends[:-1], pa.int64()), pa.array(np.diff(ends), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))], names=["doc_id", "shard", "shard_start", "n_tokens", "token_ids"])
                start += int(ends[-1])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    shards = 1 + int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES)
    ordered = docs.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    return ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(encode, SCHEMA)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, **options) -> None:
    # Spark would hand over 10,000 texts at once, which both it and the Python process hold in memory.
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS)):
        tokenized(docs, tokenizer_file, **options).write.options(**LAYOUT).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, token_ids``; ``start`` counts the ids of all earlier documents.

    Spark reads only the columns and row groups that a query asks for.  One row per file, which
    every task gets, tells where the files start.
    """
    rows = spark.read.schema(StructType.fromDDL(SCHEMA)).parquet(folder)
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    starts = sizes.selectExpr("shard", "sum(shard_tokens) over (order by shard) - shard_tokens as before")
    return rows.join(F.broadcast(starts), "shard").select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "token_ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``read_tokens`` rows with the CRC-32 of their ids, as little-endian 32-bit numbers, in place of the ids."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("token_ids")
            values, offsets = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "start", "n_tokens")] + [pa.array(crc, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokenises ``documents`` into files, reads them back and gives each document's place and checksum."""
    folder = fresh_output_dir(spark, "token_files")
    write_tokens(read_table(spark, base_dir, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return token_checksums(read_tokens(spark, folder))
