"""Corpus jobs against plain versions, on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re
import tracemalloc
import types
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from resale_analytics.llm import (components, exact_dedup, mixing, near_duplicates, partial_matching, piece_codec, quality_rules,
                                  repeated_passages, suffix_arrays, token_files, trusted_perplexity, warc_archive)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base = prose(30), prose(80).split(" ")
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (3, 40, 77)]
    return ([prose(rng.randint(12, 60)) for _ in range(12)] + [f"{prose(15)} {shared} {prose(15)}" for _ in range(3)] + near + near[:1]
            + [None, "", " ", "  a  b\n\nb ", "one", "▁ <s> don't <|endoftext|> É", "x" * 70, "ab " * 400, "word,\nword,\nword,", "A\tb", "A b", prose(4000)])


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i * 3, t, ["en", "fr", None][i % 3], ["s1", None][i % 2], 0, "no", "x") for i, t in enumerate(texts)]
    rows += [rows[1], (None, "without an id", None, None, None, None, None)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, empty):
    same = collections.defaultdict(list)
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t)
    for i, t in rows:
        same[norm(t)].append(i)
    got = {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()}
    want = {(i, hashlib.sha256(norm(t).encode()).hexdigest()): (min((x for x in same[norm(t)] if x is not None), default=None), len(same[norm(t)])) for i, t in rows}
    assert got == want
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.count() == len(same) and left.columns == docs.columns
    assert exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_near_duplicates(docs, rows, empty):
    def shingles(t):
        w = WORD.findall(t)
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    sets = [shingles(t) for _, t in rows]
    linked = lambda a, b: bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b)
    want = sorted((str(i), sum(linked(sets[k], s) for j, s in enumerate(sets) if j != k)) for k, (i, _) in enumerate(rows))
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.n_links) for r in found) == want
    assert sum(r.first for r in found) == len({(r.class_id) for r in found})
    assert near_duplicates.drop_near_duplicates(docs).count() == sum(r.first for r in found)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_boilerplate_forms_no_groups(spark, monkeypatch):
    rng = random.Random(7)  # texts made up for the test
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    common = [word() for _ in range(60)]
    texts = [" ".join(common + [word() for _ in range(80)]) for _ in range(1500)]
    copies = [t.rsplit(" ", 3)[0] + " other words here" for t in texts[:20]]
    rows = spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string").repartition(4)
    signed = near_duplicates.written(near_duplicates.signatures(rows, "doc_id", "text").withColumn("node", F.col("_id")), "signatures")
    assert signed.select(F.explode("keys").alias("key")).groupBy("key").count().filter("count > 10").count() > 0
    for most in (near_duplicates.SKETCH_ROWS, 7):
        monkeypatch.setattr(near_duplicates, "SKETCH_ROWS", most)
        got = {r.node: r.component for r in near_duplicates.alike_groups(signed).collect()}
        assert {i: c for i, c in got.items() if i != c} == {1500 + i: i for i in range(20)}


def test_pairs_at_the_threshold_are_found(spark):
    rng = random.Random(8)  # texts made up for the test
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    pairs = []
    for i in range(800):
        words = [word() for _ in range(94)]  # 90 windows, 80 of them shared with the other text: 80 / 100
        pairs += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:84] + [word() for _ in range(10)]))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(pairs, "doc_id long, text string"))
    assert got.filter("n_links = 1 and class_id = doc_id - doc_id % 2").count() >= 0.995 * len(pairs)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_suffix_array_matches_plain_sort():
    rng = np.random.default_rng(0)
    text = np.r_[rng.integers(97, 100, 400), np.full(90, 97), rng.integers(97, 99, 50)].astype(np.uint8)
    raw, starts = text.tobytes(), np.array([0, 130, 400])
    order = suffix_arrays.suffix_order(text, 64)
    assert [raw[i:i + 64] for i in order] == sorted(raw[i:i + 64] for i in range(len(raw)))
    shared = suffix_arrays.common_prefixes(text, order, starts, 64)
    for a, b in zip(order[:-1], order[1:]):
        assert shared[b] == min(64, len(os.path.commonprefix([raw[a:], raw[b:]])))


@pytest.mark.parametrize("block", [300, 1 << 20])
def test_repeated_passages(docs, rows, empty, block, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block)
    late = lambda i: (i is None, i or 0)
    first = {}
    for i, t in sorted(rows, key=lambda r: late(r[0])):
        for p in range(len(t.encode()) - 49):
            first.setdefault(t.encode()[p:p + 50], i)
    want = []
    for i, t in rows:
        b, gone = t.encode(), set()
        for p in range(len(b) - 49):
            if late(first[b[p:p + 50]]) < late(i):
                gone.update(range(p, p + 50))
        want.append((str(i), len(b), len(gone), sum(g - 1 not in gone for g in gone), bytes(x for k, x in enumerate(b) if k not in gone)))
    got = [(str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_quality_counts(docs, rows, empty):
    def counts(t):
        w, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        seen = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {k for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for k in range(i, i + 5)}
        return len(w), sum(map(len, w)), sum(t.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)
    got = quality_rules.judge(docs).collect()
    assert sorted((str(r._id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == sorted((str(i), *counts(t)) for i, t in rows)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and not (r.base_failed and r.kept) for r in got)
    assert quality_rules.keep_good(empty).count() == 0


def test_sources_with_many_poor_documents_still_reject_them(spark):
    # Texts made up for the test; the poor ones are full of symbols.
    text = lambda i, poor: " ".join(f"word{i}x{k}" + "##" * poor for k in range(12))
    poor = {"clean": 0, "a third": 100, "most": 180}
    made_up = [(1000 * s + i, text(i, i < n), "en", source, 0, "no", "x") for s, (source, n) in enumerate(poor.items()) for i in range(300)]
    got = quality_rules.judge(spark.createDataFrame(made_up, SCHEMA)).filter("not kept").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in got} == {"a third": 100, "most": 180}


def test_text_of_single_letters_is_rejected(spark):
    rng = random.Random(3)  # texts made up for the test
    texts = [" ".join(f"word{i}x{k}" for k in range(12)) for i in range(300)] + [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40)) for _ in range(5)]
    got = quality_rules.judge(spark.createDataFrame([(i, t, "en", "s1", 0, "no", "x") for i, t in enumerate(texts)], SCHEMA))
    assert sorted((r._id, r.base_failed) for r in got.filter("not kept").collect()) == [(i, False) for i in range(300, 305)]


def test_mixing(docs, rows, empty):
    sizes, plan = mixing.plan_mix(docs)
    targets = {r._source: r for r in plan.collect()}
    assert sum(r.target for r in targets.values()) == pytest.approx(1.5 * sum(len(WORD.findall(t)) for _, t in rows))
    assert all(r.target <= 2 * r.source_size for r in targets.values())
    mixed = mixing.mix(docs)
    again = collections.Counter(map(tuple, mixed.collect()))
    assert mixed.columns == docs.columns and again == collections.Counter(map(tuple, mixing.mix(docs).collect()))
    assert mixing.mix(empty).count() == 0


def test_mix_takes_whole_documents_near_each_target(docs, rows):
    sizes, plan = mixing.plan_mix(docs)
    taken = collections.Counter()
    for r in sizes.join(plan, sizes["source"].eqNullSafe(plan["_source"])).withColumn("times", mixing.repetitions(F.col("place"))).collect():
        assert 0 <= r.times <= 2
        taken[r.source] += r.times * r.size
    words = collections.Counter()
    for r in docs.collect():
        words[r.source] += len(WORD.findall(r.text or ""))
    longest = max(len(WORD.findall(t)) for _, t in rows)
    for r in plan.collect():
        assert r.source_size == words[r._source] and r.target <= 2 * r.source_size and abs(taken[r._source] - r.target) <= longest / 2
    mixed = collections.Counter()
    for r in mixing.mix(docs).collect():
        mixed[r.source] += len(WORD.findall(r.text or ""))
    assert mixed == taken


def test_water_fill_reshares_what_a_full_source_leaves(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.water_fill(sources, 1.5, 2, (3, 1, 2)).collect()}
    assert got == pytest.approx({"a": 20, "b": (315 - 20) / 3, None: (315 - 20) * 2 / 3})


def test_piece_codec(docs, rows, empty):
    model = piece_codec.sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    got = piece_codec.encode_documents(docs, f"{TOKENIZERS}/piece_bpe_32k.model", decoded_col="kept").collect()
    want = [(str(i), model.encode(t), model.decode(model.encode(t))) for i, t in rows]
    assert sorted((str(r.doc_id), r.piece_ids, r.kept) for r in got) == sorted(want)
    assert piece_codec.encode_documents(empty, f"{TOKENIZERS}/piece_bpe_32k.model").count() == 0


def test_token_files(spark, docs, rows, scratch):
    tokenizer = token_files.Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    token_files.write_tokens(docs, f"{scratch}/tokens", f"{TOKENIZERS}/word_bpe_49k.json")
    got = sorted(token_files.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert sorted((str(r.doc_id), r.token_ids) for r in got) == sorted((str(i), tokenizer.encode(t, add_special_tokens=False).ids + [1]) for i, t in rows)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(len(got))]
    assert [r.doc_id for r in got[1:]] == sorted(r.doc_id for r in got[1:])


def test_word_scores_equal_plain_counts(spark, docs, rows):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    tokens = [(i, [*WORD.findall(lower(t)), "\n"]) for i, t in rows]
    counts = collections.Counter(w for i, ws in tokens if not held(i) for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((str(i), held(i), len(ws), sum(counts[w] > 0 for w in ws), total, round(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws), 6)) for i, ws in tokens)
    got = partial_matching.score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert partial_matching.score_documents(docs.limit(0), F.lit(False)).count() == 0


def test_language_model_is_a_distribution_and_learns(docs, rows):
    got = partial_matching.score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2).collect()
    assert len(got) == len(rows)
    assert {r.held_out for r in got if r.doc_id is not None} == {zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows if i is not None}
    symbols = np.r_[np.arange(0xFE), 0xFF].astype(np.uint64)
    contexts = np.array([0x6162616261, 0x2020202020], np.uint64)
    keys = (contexts[:, None] << np.uint64(8) | symbols).reshape(-1)
    n = np.where(keys & np.uint64(255) == 98, 5, 0) + np.where(keys & np.uint64(255) == 99, 2, 0)
    pairs = np.zeros((256, 256))
    np.add.at(pairs, (((keys >> np.uint64(8)) & np.uint64(255)).astype(int), (keys & np.uint64(255)).astype(int)), n)
    chance = 10 ** partial_matching.code_lengths(keys, n, pairs)
    assert chance.reshape(2, -1).sum(axis=1) == pytest.approx([1, 1])


def test_language_model_packs_documents_in_little_memory(monkeypatch):
    words = ["".join(random.Random(i).choices("abcdefgh", k=7)) for i in range(100)]
    texts = [" ".join(random.Random(i).choices(words, k=500)) for i in range(1000)]  # made up for the test
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(texts), pa.array([i % 7 == 2 for i in range(1000)])], names=["id", "text", "held_out"])
    monkeypatch.setattr(partial_matching, "TaskContext", types.SimpleNamespace(get=lambda: types.SimpleNamespace(partitionId=lambda: 0)))
    pack = partial_matching.packed(types.SimpleNamespace(mapInArrow=lambda function, schema: function))
    tracemalloc.start()
    try:
        rows = sum(b["n"].to_numpy()[0] for b in pack(iter([batch])) if b["kind"][0].as_py() == partial_matching.DOCUMENT)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 1000 and peak < 50 << 20


def test_language_model_gets_few_bytes_at_once(spark, docs, monkeypatch):
    name, seen = "spark.sql.execution.arrow.maxBytesPerBatch", []
    before, write = spark.conf.get(name), partial_matching.written
    monkeypatch.setattr(partial_matching, "written", lambda df, job: seen.append((job, spark.conf.get(name))) or write(df, job))
    partial_matching.score_documents(docs, F.lit(False))
    assert int(dict(seen)["packed_documents"]) <= 4 << 20 and spark.conf.get(name) == before


def test_token_files_take_few_texts_at_once(spark, docs, scratch, monkeypatch):
    name, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(name)
    monkeypatch.setattr(type(docs.write), "parquet", lambda self, path: seen.append(spark.conf.get(name)))
    token_files.write_tokens(docs, f"{scratch}/tokens", os.path.join(TOKENIZERS, token_files.TOKENIZER_FILE))
    assert seen == [str(token_files.BATCH_ROWS)] and spark.conf.get(name) == before


def test_perplexity_tells_noise_from_prose(spark, docs, empty):
    noise = spark.createDataFrame([(9999, "@@## %%^^ " * 30, "en", "s1", 0, "no", "x")], SCHEMA)
    trusted = docs.filter("n_chars = 0 and length(text) > 50").select("doc_id")
    got = {r._id: r for r in trusted_perplexity.judge(docs.union(noise), trusted).collect()}
    assert got[9999].perplexity > 3 * got[0].perplexity
    model = trusted_perplexity.KneserNey(np.array([0x616263646566, 0x616263646567], np.uint64), np.array([3, 1]))
    every = np.uint64(0x616263646500) | np.r_[np.arange(0xFE), 0xFF].astype(np.uint64)
    assert (2 ** -model.bits(every)).sum() == pytest.approx(1)
    assert trusted_perplexity.judge(empty, trusted.limit(0)).count() == 0


def test_few_trusted_documents_still_reject_noise(spark, docs):
    noise = spark.createDataFrame([(9999, "@@## %%^^ " * 30, "en", "s1", 0, "no", "x")], SCHEMA)  # made up for the test
    prose = docs.filter("doc_id < 36")
    got = {r._id: r.kept for r in trusted_perplexity.judge(prose.union(noise), prose.select("doc_id")).collect()}
    assert got == {**{3 * i: True for i in range(12)}, 9999: False}


def test_only_long_trusted_documents_still_reject_noise(spark, docs):
    prose = [r.text for r in docs.filter("length(text) > 60 and text like '% %' and text not like '%ab ab%'").select("text").distinct().collect()]
    long = [(i, " ".join(random.Random(i).sample(prose, len(prose)) * 12), "en", "s", 0, "x", "x") for i in range(12)]  # made up for the test
    assert min(len(r[1].encode()) for r in long) > 64 << 10
    noise = [(99, "@@## %%^^ " * 30, "en", "s1", 0, "no", "x")]
    got = {r._id: r.kept for r in trusted_perplexity.judge(spark.createDataFrame(long + noise, SCHEMA), spark.range(12).select(F.col("id").alias("doc_id"))).collect()}
    assert got == {**dict.fromkeys(range(12), True), 99: False}


def test_perplexity_model_learns_from_all_trusted_text_not_set_aside(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(40)) for _ in range(6000)]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    got = [r.perplexity for r in trusted_perplexity.judge(docs, docs.select("doc_id")).collect()]
    assert len(got) == 6000 and sum(p < 10 for p in got) == pytest.approx(4500, abs=2)  # what it learned from is easy to predict


def test_perplexity_by_slices_equals_the_whole_model(docs, monkeypatch):
    monkeypatch.setattr(trusted_perplexity, "PACK_BYTES", 4000)
    learned = docs.filter("doc_id % 2 = 0").select(F.col("doc_id").alias("id")).distinct()
    got = sorted((r._id or -1, r.lang or "", r.perplexity) for r in trusted_perplexity.perplexities(docs, learned, "doc_id", "text", "lang").collect())

    def grams_of(text):
        data = b"\xfe" * 5 + (text or "").encode() + b"\xff"
        return [int.from_bytes(data[i:i + 6]) for i in range(len(data) - 5)]

    rows = docs.collect()
    seen = collections.Counter(g for r in rows if r.doc_id is not None and r.doc_id % 2 == 0 for g in grams_of(r.text))
    keys = np.array(sorted(seen), np.uint64)
    model = trusted_perplexity.KneserNey(keys, np.array([seen[int(k)] for k in keys]))
    want = sorted((r.doc_id or -1, r.lang or "", 2 ** model.bits(np.array(grams_of(r.text), np.uint64)).mean()) for r in rows)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want], rel=1e-12)


def test_archives_of_pages_with_repeated_ids(spark, scratch):
    a, b = "<p>a</p>" * 200, "<p>b</p>" * 200
    pages = [(1, "u", a), (1, "v", b), (2, "w", a), (None, "x", b), (5, "y", "<i>" * 900)]
    schema = "page_id long, url string, html string"
    files = warc_archive.write_archives(spark.createDataFrame(pages, schema).repartition(5), f"file://{scratch}/archives")
    read = warc_archive.read_archives(files)
    assert files.count() > 1 and read.select(F.spark_partition_id()).distinct().count() > 1
    got = collections.Counter((r.page_id, r.url, r.record_type, r.refers_to, r.payload_digest) for r in read.collect())
    sha = lambda t: hashlib.sha1(t.encode()).hexdigest()
    assert got == collections.Counter([(1, "u", "revisit", 2, sha(a)), (1, "v", "response", None, sha(b)), (2, "w", "response", None, sha(a)),
                                       (None, "x", "response", None, sha(b)), (5, "y", "response", None, sha("<i>" * 900))])
    assert warc_archive.read_archives(warc_archive.write_archives(spark.createDataFrame([], schema), f"file://{scratch}/none")).count() == 0


def test_archives(spark, scratch):
    html = "<p>é</p>" * 200
    pages = [(1, "http://a", html, "x"), (7, None, html, "x"), (3, "http://b", html, "x"), (4, "u", "short", "x"), (5, "u", "short", "x"), (6, "u\r\nX: y", None, "x")]
    files = warc_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, payload string"), f"file://{scratch}/archives")
    got = {r.page_id: r for r in warc_archive.read_archives(files).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 7), 3: ("revisit", 7), 7: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    for i, _, text, _ in pages:
        full = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(full), hashlib.sha1(full).hexdigest())
        assert bytes(got[i].payload) == (b"" if i in (1, 3) else full)


def test_pipeline_keeps_the_columns_of_documents(spark, docs, empty):
    for table in (docs, empty):
        for name, stage in corpus_pipeline.STAGES:
            columns, table = table.columns, stage(spark, table, "")
            assert table.columns == columns or name == corpus_pipeline.STAGES[-1][0]
        table.count()
