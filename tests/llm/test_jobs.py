"""Every registered corpus job over one small table folder, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from quillon.llm import (
    clustering,
    decontamination,
    licenses,
    lines,
    mixing,
    near_duplicates,
    packing,
    repeated_passages,
    secrets,
    sharding,
    toxicity,
    vectors,
    whitening,
)
from tests.llm import test_clustering, test_lines, test_repeated_passages, test_whitening
from tests.llm.corpus import lower_ascii, odd_rows, prose, terms, words

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
BENCHMARK = [(1, prose(50, 14)), (2, prose(51, 6)), (10, prose(50, 12)), (3, None), (4, "...")]
# Credentials made up for the test.
SECRETS = "Password = 'abc12345' x AKIA" + "Q7" * 9 + " api-key: no token:short " + "0a1b" * 7 + " é secret=zyxwvu.9 passwd:" + "f" * 30
NOTICES = "The MIT License, general public license. MIT license\nApache License"


@pytest.fixture(scope="module")
def rows():
    # Without the repeated row: documents have an id each.
    found = dict(odd_rows())
    found |= {20: SECRETS, 21: NOTICES, 22: prose(7, 30) + " " + BENCHMARK[0][1] + " end", 23: BENCHMARK[1][1], 24: prose(7, 30)}
    return sorted(found.items())


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    pick = random.Random(6)
    docs = [(i, t, "en", ["web", None, "books", "Code"][i % 4], len(t or ""), "given") for i, t in rows]
    embeddings = [(i, [pick.gauss(0, 0.2) for _ in range(64)], 0) for i in range(150)] + [(200, None, 0), (250, [math.nan] * 64, 0), (300, [None] * 64, 0)]
    for name, data, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long, toxic string"),
        ("benchmark", BENCHMARK, "item_id long, text string"),
        ("labels", [(i, 1, int(i == 20)) for i, _ in rows], "doc_id long, quality int, toxic int"),
        ("embeddings", embeddings, "vec_id long, embedding array<float>, label int"),
    ):
        spark.createDataFrame(data, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def results(frame, types, key="doc_id"):
    """Rows by key, after a look at the names and types of their columns."""
    assert [f"{n} {t}" for n, t in frame.dtypes][: len(types.split(", "))] == types.split(", ")
    found = frame.collect()
    return {r[key]: r for r in found} if key else found


def test_repeated_lines(spark, folder, rows):
    got = results(lines.documents_without_repeated_lines(spark, folder), "doc_id bigint, n_lines bigint, n_removed bigint")
    gone = lines_to_remove(rows)
    for i, text in rows:
        kept = None if text is None else sha("\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone.get(i, [])))
        n_lines = 0 if text is None else text.count("\n") + 1
        assert (got[i].n_lines, got[i].n_removed, got[i].removed_lines, got[i].kept_sha256) == (n_lines, len(gone.get(i, [])), gone.get(i, []), kept)


def lines_to_remove(rows):
    """The long text repeats nothing, and comparing it word by word would take minutes."""
    return test_lines.brute([r for r in rows if r[0] != 11])


def test_benchmark_passages(spark, folder, rows):
    types = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    got = results(decontamination.benchmark_hits(spark, folder), types)
    for i, text in rows:
        w, hit, items = terms(text), set(), set()
        for item, passage in BENCHMARK:
            p = terms(passage)
            windows = {tuple(p[k : k + 10]) for k in range(len(p) - 9)} or ({tuple(p)} if p else set())
            for window in windows:
                for k in range(len(w) - len(window) + 1):
                    if tuple(w[k : k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        items.add(str(item))
        assert tuple(got[i])[1:6] == (len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert got[22].n_items == 2 and got[23].contaminated


def test_passages_that_repeat(spark, folder, rows):
    got = results(repeated_passages.documents_without_repeats(spark, folder), "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")
    for i, (kept, n, gone) in test_repeated_passages.brute(rows).items():
        assert tuple(got[i])[1:4] == (n, gone, sha(kept))


def test_secrets(spark, folder, rows):
    got = results(secrets.document_secrets(spark, folder), "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [("assign", re.compile(assign, re.I | re.A), 6), ("access", re.compile("(AKIA[A-Z0-9]+)"), 20), ("hex", re.compile("([0-9a-f]+)"), 24)]
    for i, text in rows:
        spans = sorted((m.start(), k, m.end()) for k, (_, rule, n) in enumerate(rules) for m in rule.finditer(text or "") if len(m[1]) >= n)
        counts = [sum(k == rank for _, k, _ in spans) for rank in range(3)]
        base = [f"{rules[k][0]}:{start}:{end}" for start, k, end in spans]
        assert list(got[i])[1:5] == [*counts, sha(",".join(base))] and set(base) <= set(got[i].spans.split(",")) | {""}
    assert min(got[20].n_assign, got[20].n_access, got[20].n_hex) >= 1


def test_nearest_vectors(spark, folder):
    got = results(vectors.nearest_vectors(spark, folder), "query_id bigint, rank int, vec_id bigint, score bigint", key=None)
    known = embeddings(spark, folder)
    want = []
    for q in (i for i in known if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(known[q], v)), i) for i, v in known.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want) and len(got) == 15


def embeddings(spark, folder, scale=256):
    found = spark.read.parquet(f"{folder}/embeddings.parquet").filter("vec_id < 200").collect()
    return {r.vec_id: [math.floor(scale * x) for x in r.embedding] for r in found}


def test_shards(spark, folder, rows):
    types = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    got = results(sharding.document_shards(spark, folder), types)
    for i, text in rows:
        data = (text or "").encode()
        assert (got[i].size, got[i].text_crc32, got[i].law, got[i].grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
    for shard in {r.shard for r in got.values()}:
        slots = sorted(r.slot for r in got.values() if r.shard == shard)
        assert 0 <= shard < 24 and slots == list(range(len(slots)))


def test_packing(spark, folder, rows):
    types = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    got = results(packing.packed_documents(spark, folder), types, key=None)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    total = 0
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        for r in (mine := [r for r in got if r.doc_id == i]):
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        assert sum(r.length for r in mine) == len(ids)
    assert len({r.sequence_id for r in got}) == -(-total // 2048)


def test_licenses(spark, folder, rows):
    types = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
    got = results(licenses.document_licenses(spark, folder), types)
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    for i, text in rows:
        w = terms(text)
        at = [(k, label) for label, p in phrases.items() for k in range(len(w)) if w[k : k + len(p)] == p]
        places = [k for k, _ in at]
        want = len(w), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))
        assert tuple(got[i])[1:6] == want and 0 <= got[i].score <= 1
    assert got[21].n_base == 4


def test_near_duplicates(spark, folder, rows):
    got = results(near_duplicates.document_groups(spark, folder), "doc_id bigint, fingerprint string, component_id bigint")
    prints = {}
    for i, text in rows:
        w = words(lower_ascii(text or ""))
        shingles = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {i: tuple(r)[1:3] for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_toxicity(spark, folder, rows):
    got = results(toxicity.document_toxicity(spark, folder), "doc_id bigint, severity double, toxic boolean")
    assert set(got) == {i for i, _ in rows}


def test_mix(spark, folder, rows):
    got = results(mixing.document_mix(spark, folder), "doc_id bigint, size bigint, source_size bigint, target double, taken bigint")
    source = lambda i: ["web", None, "books", "Code"][i % 4]
    sizes = {}
    for i, text in rows:
        sizes[source(i)] = sizes.get(source(i), 0) + len(words(text))
    weight, targets, total = {"Code": 3, "books": 1, "web": 2, None: 3}, {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in targets]
        left = total - sum(targets.values())
        shares = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s: 2.0 * sizes[s] for s in open_ if shares[s] > 2 * sizes[s]}
        targets |= full or shares
        if not full:
            break
    for i, text in rows:
        assert (got[i].size, got[i].source_size) == (len(words(text)), sizes[source(i)]) and 0 <= got[i].taken <= 2 * got[i].size
        assert got[i].target == pytest.approx(targets[source(i)])
    for s in sizes:
        assert abs(sum(r.taken for i, r in got.items() if source(i) == s) - targets[s]) <= 1


def test_clusters(spark, folder):
    types = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    got = results(clustering.embedding_clusters(spark, folder), types, key=None)
    known = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").filter("vec_id < 200").collect()]
    assert sorted(map(tuple, got)) == test_clustering.brute_force(known, 64, 40, 5)


def test_whitening_job(spark, folder):
    types = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    got = results(whitening.whitened_embeddings(spark, folder), types, key=None)
    known = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").filter("vec_id < 200").collect()]
    test_whitening.check(got, known, 32)


def test_pipeline(spark, folder, rows):
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.collect()}
    assert {"doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"} <= set(packed.columns)
    # Exact copies, and texts that lost all they had to earlier ones, leave one document.
    assert 5 <= len(kept) < len(rows) and 8 in kept


def test_input_columns_survive_the_toxicity_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and kept.filter("toxic = 'given'").count() == kept.count() > 0
