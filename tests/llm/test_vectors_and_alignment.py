"""Vector jobs and token alignment against plain versions, on small rows made up for the tests."""

import collections
import hashlib
import math
import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from resale_analytics.llm import near_vectors, perfect_hash, token_alignment, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, node string, vector int"
BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def made_up_vectors():
    rng = np.random.default_rng(7)
    groups = np.repeat(rng.normal(size=(40, 32)), 6, axis=0)
    near = groups + rng.normal(size=groups.shape) * np.tile([0, 0, 0.02, 0.08, 0.14, 0.2], 40)[:, None]
    vectors = [v.tolist() for v in np.float32(near)]
    vectors += [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [math.inf] + [1.0] * 31, [3e38] * 32, [-3e38] * 32, [1.0] * 16]
    rows = [(i, v, None if i % 11 == 0 else i // 60, "x", "y", 1) for i, v in enumerate(vectors)]
    return rows + [rows[8], (None, vectors[9], 0, None, None, None), (12, vectors[70], 1, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_vectors()


def is_fine(vector, dims=None):
    return bool(vector) and (dims is None or len(vector) == dims) and all(x is not None and math.isfinite(x) for x in vector)


def test_vector_codes_equal_plain_search(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    books = vector_codes.train_codebooks(vectors, parts=4, entries=16)
    limit = math.isqrt((1 << 61) // 32)
    whole = lambda v: np.clip(np.floor(np.array(v, float) * 256), -limit, limit).astype(np.int64)
    kept = [(key, whole(key[2])) for key in sorted((i is None, i or 0, v) for i, v, *_ in rows if is_fine(v, 32))]
    parts = np.split(np.array([x for _, x in kept]), 4, axis=1)
    nearest = lambda part, book: ((part[:, None] - book[None]) ** 2).sum(axis=2)
    want = [p[:16].copy() for p in parts]
    for _ in range(2):
        for part, book in zip(parts, want):
            entry = nearest(part, book).argmin(axis=1)
            for e in set(entry):
                book[e] = part[entry == e].sum(axis=0) // (entry == e).sum()
    assert np.array_equal(books, np.concatenate(want, axis=1))
    distance = [nearest(p, b) for p, b in zip(parts, want)]
    codes = ["".join(f"{d[i].argmin():02x}" for d in distance) for i in range(len(kept))]
    errors = sum(d.min(axis=1) for d in distance)
    coded = vector_codes.encode_vectors(vectors, books, parts=4)
    assert coded.columns == ["vec_id", "label", "node", "vector", "code", "error"]
    assert collections.Counter((r.vec_id, r.code, r.error) for r in coded.collect()) == collections.Counter(
        (None if key[0] else key[1], c, int(e)) for (key, _), c, e in zip(kept, codes, errors))


def test_nearest_entry_for_any_numbers():
    rng = np.random.default_rng(3)
    for spread in (1, 3, 100, 10_000_000):
        entries, x = rng.integers(-spread, spread + 1, (64, 3)), rng.integers(-3 * spread, 3 * spread + 1, (500, 3))
        distance = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
        entry, error = vector_codes.PartBook(entries).nearest(x)
        assert np.array_equal(entry, distance.argmin(axis=1)) and np.array_equal(error, distance.min(axis=1))


def test_near_vectors_equal_all_pairs(spark, rows):
    linked = [is_fine(v) and any(v) and label is not None for _, v, label, *_ in rows]
    unit = [np.array(v, float) / np.abs(v).max() if ok else None for (_, v, *_), ok in zip(rows, linked)]
    unit = [None if u is None else u / np.linalg.norm(u) for u in unit]
    link = lambda i, j: i != j and linked[i] and linked[j] and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98
    near = [[j for j in range(len(rows)) if link(i, j)] for i in range(len(rows))]
    want = collections.Counter()
    for i, row in enumerate(rows):
        group, new = {i}, [i]
        while new:
            new = [k for j in new for k in near[j] if k not in group and not group.add(k)]
        least = min((rows[j][0] for j in group if rows[j][0] is not None), default=None)
        want[row[0], len(near[i]), least, row[0] == least] += 1
    assert sum(n for (_, links, *_), n in want.items() if links) > 100
    got = near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert collections.Counter(tuple(r) for r in got.collect()) == want


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    for name, value in (("BLOCK_ROWS", 40), ("WINDOW", 20), ("STEP", 30)):
        monkeypatch.setattr(near_vectors, name, value)
    rng = np.random.default_rng(2)
    x = rng.normal(size=24) + rng.normal(size=(300, 24)) * 0.12
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r.n_links for r in near_vectors.near_vectors(vectors).collect()}
    assert got == dict(enumerate(((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist()))


def test_more_passes_for_larger_labels():
    assert near_vectors.passes_needed(0) <= near_vectors.passes_needed(10**6) < near_vectors.passes_needed(10**12) < 60


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 5000))
    assert sorted(perfect_hash.find(perfect_hash.build(keys), keys)) == list(range(len(keys)))
    assert perfect_hash.build(keys[:0]) == [] and perfect_hash.find([], keys[:2]).tolist() == [-1, -1]


class PlainAlignment:
    """Both libraries on whole texts, and a walk along both lists of tokens."""

    def __init__(self):
        self.a, self.b = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
        self.a.encode_special_tokens = True
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def links(self, text):
        """Groups as text, and the pairs of overlapping tokens."""
        whole = (" " + (text or "")).encode()
        a = self.a.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, len(bytes(self.byte[c] for c in t))) for i, t in zip(a.ids, a.tokens)]
        pieces = [(i, bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode())
                  for i in self.b.encode(text or "")]
        if not text or b"".join(p for _, p in pieces) != whole:
            return 0, 0, [], []
        cuts = lambda tokens: [(i, sum(n for _, n in tokens[:k]), sum(n for _, n in tokens[:k + 1])) for k, (i, _) in enumerate(tokens)]
        a, b = cuts(a), cuts([(i, len(p)) for i, p in pieces])
        ends = [0, *sorted({e for *_, e in a} & {e for *_, e in b})]
        name = lambda side, i, j: ",".join(str(t) for t, s, e in side if i <= s and e <= j)
        return (len(a), len(b), [f"{name(a, i, j)}|{name(b, i, j)}" for i, j in zip(ends, ends[1:])],
                [(i, k) for i, s, e in a for k, u, v in b if s < v and u < e])

    def report(self, rows):
        found = [(i, *self.links(t)) for i, t in rows]
        counts, best = collections.Counter(p for *_, links in found for p in links), collections.Counter()
        for (_, b), n in counts.items():
            best[b] = max(best[b], n)
        return collections.Counter((i, na, nb, len(g), len(p), sum(counts[x] == best[x[1]] for x in p), sum(counts[x] for x in p),
                                    hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for i, na, nb, g, p in found)


TEXTS = [None, "", " ", "  ", "a", "a ", " a", "a  b\n  c \n", "don't <|endoftext|> <s> x", "Été à la plage, 12 000 €", "mark ▁ inside", "漢字かな交じり文", "\n", "x\n\ny",
         "one two one two three", "one two one two three", "word " * 300, "z" * 500, "tab\tand hard blank   wide", "\x00 \x1c \x85 end", "😀 👩‍👩‍👧 é"]


def test_alignment_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 200)
    monkeypatch.setattr(token_alignment, "SLICE_ROWS", 3)
    monkeypatch.setattr(token_alignment, "TEAM", 2)
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    rows = [*enumerate(TEXTS), (3, "again one two"), (None, "no id one")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, block string, n_a int").repartition(3)
    got = token_alignment.align_tokens(docs, BYTE_FILE, PIECE_FILE)
    assert collections.Counter(tuple(r) for r in got.collect()) == PlainAlignment().report(rows)


def test_tasks_of_the_second_pass_stay_small(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 200)
    monkeypatch.setattr(token_alignment, "SLICE_ROWS", 1)
    docs = spark.createDataFrame([(i, f"made up {i} " * 40) for i in range(40)], "doc_id long, text string").coalesce(1)
    got = token_alignment.align_tokens(docs, BYTE_FILE, PIECE_FILE)
    assert got.rdd.getNumPartitions() == 20 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert got.count() == 40


def test_chunks_align_like_whole_texts():
    plain, table = PlainAlignment(), token_alignment.ChunkTable(token_alignment.Vocabularies(BYTE_FILE, PIECE_FILE))

    @settings(max_examples=400, deadline=None)
    @given(st.text(st.one_of(st.sampled_from(" \n\t ab'.,1é▁"), st.characters(exclude_categories=["Cs"])), max_size=30))
    def check(text):
        block = token_alignment.Block()
        block.add(table, [0], [text])
        groups = plain.links(text)[2]
        assert block.groups == [hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""]

    check()


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert vector_codes.encode_vectors(vectors, vector_codes.train_codebooks(vectors)).count() == 0
    assert near_vectors.near_vectors(vectors).count() == 0
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTE_FILE, PIECE_FILE).count() == 0
