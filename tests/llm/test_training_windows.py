"""Windows of several lengths, whitened embeddings and the filter audit against plain versions.

All texts, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from eventflow.llm import filter_audit, quality, tiered_packing, tokens, whitening

WORD = re.compile("[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "two two words", "CAPITALS # here", "x" * 5000, "é ΣΟΦΟΣ \U0001f600"]


def made_up_texts(count: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(200)]
    return [" ".join(rng.choices(vocabulary, k=rng.choice([3, 40, 70, 400, 3000]))) for _ in range(count)]


def test_windows_are_full_and_hold_every_id_once(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tiered_packing, "GROUP_PIECES", 20)  # several groups and turns
    path = os.path.join(tokens.tokenizer_folder(), "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = ODD_TEXTS + made_up_texts(60)
    rows = [(k, text, "kept") for k, text in enumerate(texts)] + [(None, "no id", "kept")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = tiered_packing.with_checksums(tiered_packing.pack_documents(frame, path)).collect()
    windows, pieces = defaultdict(list), defaultdict(list)
    for row in found:
        windows[row.sequence_id].append(row)
        pieces[row.doc_id].append(row)
    for window in windows.values():
        window.sort(key=lambda row: row.offset)
        assert [row.offset for row in window] == [sum(r.length for r in window[:k]) for k in range(len(window))]
        assert sum(row.length for row in window) == window[0].context  # no padding
        assert window[0].context.bit_count() == 1 and window[0].context <= 2048
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for row in sorted(pieces.pop(doc_id), key=lambda row: row.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert row.ids_crc32 == zlib.crc32(ids[at:at + row.length])
            at += row.length
        assert at == len(ids)
    assert not pieces
    assert tiered_packing.pack_documents(frame.limit(0), path).count() == 0


def test_documents_keep_their_context_size_and_steps_are_balanced():
    rng = random.Random(3)
    lengths = [rng.randint(1, rng.choice([300, 700, 1400, 2048])) for _ in range(6000)]
    windows, rest = tiered_packing.pack_contexts(lengths)
    assert sum(size for size, _ in windows) + sum(part.length for part in rest) == sum(lengths)
    assert {size for size, _ in windows} >= {2048, 1024, 512}
    for size, parts in windows:  # a short window never holds a longer document's start
        assert all(part.begin or lengths[part.piece] <= size or part.length < lengths[part.piece] for part in parts)
    whole = sum(1 for _, parts in windows for part in parts if part.length == lengths[part.piece])
    assert whole > 0.8 * len(lengths)
    steps = defaultdict(list)
    for (size, _), step in zip(windows, tiered_packing.balanced_steps(windows)):
        steps[step].append(size)
    assert all(len(set(sizes)) == 1 for sizes in steps.values())
    full = [sum(sizes) for sizes in steps.values() if len(steps) > 4]
    assert max(full) <= 1.5 * tiered_packing.STEP_TOKENS


def embedding_rows(spark, vectors, odd=()):
    return spark.createDataFrame([(k, v, "kept") for k, v in enumerate(vectors)] + [(900 + k, v, "kept") for k, v in enumerate(odd)],
                                 "vec_id long, embedding array<double>, n string")


def test_whitening_matches_a_dense_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(0, 1, (400, 20)) @ rng.normal(0, 0.4, (20, 20))).round(3)
    vectors[10:20] = vectors[10]  # repeated rows
    odd = [None, [], [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] * 20]
    rows = whitening.whiten(embedding_rows(spark, vectors.tolist(), odd), wanted=6).collect()
    x = np.floor(vectors * 64).astype(np.int64) + 1_000_000
    whole = len(x) * x - x.sum(axis=0)
    centred = whole / len(x)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ directions[:, ::-1][:, :6]) / np.sqrt(values[::-1][:6])
    assert len(rows) == 400 * 6
    found = np.zeros((400, 6))
    for row in rows:
        found[row.vec_id, row.component - 1] = row.whitened
        assert (row.n, row.deviation) == (400, int((whole[row.vec_id] ** 2).sum()))
        assert row.explained == pytest.approx(values[-row.component] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-8


def test_whitening_of_vectors_that_hardly_vary(spark):
    flat = [[1.0, 2.0, float(k % 5)] for k in range(10)]
    assert {row.component for row in whitening.whiten(embedding_rows(spark, flat)).collect()} == {1}
    assert whitening.whiten(embedding_rows(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whitening.whiten(embedding_rows(spark, [], [None])).count() == 0
    with pytest.raises(ValueError, match="unequal lengths"):
        whitening.whiten(embedding_rows(spark, [[1.0], [1.0, 2.0]]))


def test_filter_audit_matches_running_every_order(spark):
    texts = ODD_TEXTS + made_up_texts(25) + ["A CAPITAL text $ " * 30, "plain words " * 60]
    rng = random.Random(6)
    rows = [(k, text, rng.choice(["a", "b", None])) for k, text in enumerate(texts + rng.sample(texts, 20))]
    marks = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, len(rows), 2)]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, source string, mask int")
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    first, fails = {}, {}
    for doc_id, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        first.setdefault(text, doc_id)
        fails[doc_id] = {letter for letter, failed in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search(r"[#$%&*|]", text)),
            first[text] < doc_id)) if failed}
    good, toxic = {k for k, q, _ in marks if q == 1}, {k for k, _, t in marks if t == 1}
    expected = {}
    for part in ("a", "b", ""):
        ids = {doc_id for doc_id, _, source in rows if (source or "") == part}
        shares = defaultdict(int)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                gone = {k for k in left if letter in fails[k]}
                failing = {k for k in ids if letter in fails[k]}
                left -= gone
                shares[letter] += len(gone)
                expected[part, "".join(order), step] = [len(left), len(gone), len(failing - gone), sum(fails[k] == {letter} for k in ids),
                                                        len(gone & good), len(gone & toxic)]
        for (name, order, step), values in expected.items():
            if name == part:
                values.append(shares[order[step - 1]])
    found = filter_audit.filter_interactions(frame, labels).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == expected
    assert len(found) == len(expected)
    assert filter_audit.filter_interactions(frame.limit(0), labels).count() == 0


def test_identical_texts_without_or_with_repeated_ids(spark):
    frame = spark.createDataFrame([(3, "same", "s"), (3, "same", "s"), (None, "same", "s"), (None, "other", "s"), (None, "other", "s")],
                                  "doc_id long, text string, source string")
    labels = spark.createDataFrame([(3, 1, 0), (3, 0, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.failed_filters(frame, labels).groupBy("id", (filter_audit.F.col("mask") >= filter_audit.DUPLICATE).alias("copy"),
                                                              "good", "toxic").count().collect()
    assert {tuple(row) for row in rows} == {(3, False, True, True, 2), (None, True, False, False, 1), (None, False, False, False, 2)}


def test_a_text_scores_the_same_in_any_company(spark):
    rng = np.random.default_rng(7)
    classifier = quality.Classifier(rng.normal(0, 9, (3, quality.BUCKETS)), 0.1, 1.3, -0.2)
    texts = made_up_texts(12, seed=8) + ODD_TEXTS + ["last line\nlast line\n \n \nlast line"]
    for text in texts:
        alone = quality._report(pa.array([text], pa.string()), classifier, 0.5)
        for company in ([text, *texts], [*texts, text]):
            place = 0 if company[0] is text else -1
            among = quality._report(pa.array(company, pa.string()), classifier, 0.5)
            assert {name: values[place] for name, values in among.items()} == {name: values[0] for name, values in alone.items()}
    assert alone["n_dup_lines"][0] == 2


def test_long_texts_are_counted_in_parts(monkeypatch):
    classifier = quality.Classifier(np.zeros((3, quality.BUCKETS)), 1.0, 1.0, 0.0)
    texts = pa.array(["é word " * 40 + "x" * 300 + " end # " + "é word " * 40, "short", None])
    whole = quality._report(texts, classifier, 0.5)
    monkeypatch.setattr(quality, "PART_BYTES", 64)
    monkeypatch.setattr(quality.text_parts, "__defaults__", (64,))
    parts = quality._report(texts, classifier, 0.5)
    assert all(np.array_equal(whole[name], parts[name]) for name in whole)


def test_a_very_long_text_needs_little_memory():
    classifier = quality.Classifier(np.zeros((3, quality.BUCKETS)), 1.0, 1.0, 0.0)
    rng = np.random.default_rng(9)
    text = pa.array([" ".join(f"w{k}" for k in rng.integers(0, 50_000, 3_700_000))])  # 25 MB
    tracemalloc.start()
    quality._report(text, classifier, 0.5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20
