"""SentencePiece encoding and decoding through a table of distinct chunks.

In the models served here no piece holds a white-space marker after another character, so no
piece crosses the start of a marked word.  Words can then be segmented on their own: each task
segments every distinct marked word once and joins the ids back by position.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.llm.tables import read_table

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Distinct words that a task remembers; it starts a new table beyond that.
TABLE_WORDS = 1_000_000
#: A run of spaces and the word after it.
CHUNK = re.compile(" +[^ ]*")


def words_stand_alone(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece of the model has a marker after another character."""
    return not any(MARKER in model.id_to_piece(i).lstrip(MARKER) for i in range(model.get_piece_size()))


class ChunkTable:
    """Ids of whole texts, with every distinct chunk segmented once by the library."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if not words_stand_alone(self.model):
            raise ValueError(f"{model_file}: pieces cross word starts, so words can't be segmented alone")
        self.start()

    def start(self) -> None:
        # The library puts a marker before what it gets; a lone marker can't be had that way.
        self.ids: dict[str, list[int]] = {" ": [self.model.piece_to_id(MARKER)]}

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        for text in texts:
            chunks = CHUNK.findall(" " + text.replace(MARKER, " ")) if text else []
            if new := [c for c in set(chunks) if c not in self.ids]:
                if len(self.ids) > TABLE_WORDS:
                    self.start()
                    new = [c for c in set(chunks) if c not in self.ids]
                self.ids.update(zip(new, self.model.encode([c[1:] for c in new], num_threads=1)))
            yield [i for c in chunks for i in self.ids[c]]

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


def encode_documents(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids", decoded_col: str | None = None) -> DataFrame:
    """``docs`` with the ids of each whole text and, if asked for, the text decoded from them.

    Null and empty texts have no ids and decode to empty text.  Other columns pass through, and
    columns named like a new one are replaced.  Repeated rows are encoded alike.
    """
    new = [ids_col] + ([decoded_col] if decoded_col else [])
    names = docs.columns
    kept = [c for c in names if c not in new]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name in kept),
                        f"`{ids_col}` array<int>", *([f"`{decoded_col}` string"] if decoded_col else [])])
    text_at = names.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model_file)
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = list(table.encode([t or "" for t in rows.column(text_at).to_pylist()]))
                columns = [rows.column(i) for i, c in enumerate(names) if c in kept] + [pa.array(ids, pa.list_(pa.int32()))]
                if decoded_col:
                    columns.append(pa.array([table.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=kept + new)

    return docs.mapInArrow(encode, schema)


def encoding_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document the number of ids, and digests of the ids and of the text decoded from them."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model_file)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for ids in table.encode([t or "" for t in batch.column(1).to_pylist()]):
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
                of_text.append(hashlib.sha256(table.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                              pa.array(of_text, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every encoded and decoded document; the model lies in ``TOKENIZER_DIR``."""
    return encoding_digests(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
