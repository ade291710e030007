"""Spelling variants, whitening and token counts against brute-force versions on made-up rows."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from wearlytics.llm import spelling
from wearlytics.llm.spelling import spelling_variants
from wearlytics.llm.token_counts import count_tokens, merged_count, piece_ranks
from wearlytics.llm.whitening import TASKS_A_CORE, Vectors, leading_eigenpairs, whiten

DOCS = "doc_id long, text string, word string, n int, key int"
VECTORS = "vec_id long, embedding array<float>, label int, n int, x int"
LOWER = {65 + i: 97 + i for i in range(26)}


def misspelt_texts():
    """Invented words with random misspellings, so that many are one edit apart."""
    r = random.Random(7)
    letters = "abcdeéÀÿz"
    words = ["".join(r.choices(letters, k=r.randint(3, 9))) for _ in range(80)]
    out = []
    for _ in range(400):
        text = []
        for w in r.choices(words, weights=[1 / (i + 1) for i in range(80)], k=r.randint(0, 60)):
            at = r.randrange(len(w))
            text.append(r.choice([w] * 6 + [w[:at] + w[at + 1:], w[:at] + r.choice(letters) + w[at:],
                                            w[:at] + r.choice(letters) + w[at + 1:], w.upper()]))
        out.append(r.choice([" ", ", ", "1", "日", "\n"]).join(text))
    long_word = "ab" * 40_000
    chain = ["kkkkk " * 80, "kkkkkm " * 30, "kkkkkmn " * 12, "kkkkkmno " * 5]
    return out + chain + [None, "", "123 ...", long_word, long_word, long_word + "c", long_word + "c", long_word + "c",
                  long_word + " " + long_word]


def expected_variants(texts, ids):
    counts = Counter()
    for i, text in zip(ids, texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{i}:{run}".encode())
            if i is not None and h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [] for w in n}
    for a in n:
        for b in n:
            if len(a) == len(b) and len(a) < 100 and sum(x != y for x, y in zip(a, b)) == 1:
                near[a].append(b)
            elif len(a) == len(b) + 1:
                at = len(os.path.commonprefix([a, b]))
                if a[at + 1:] == b[at:]:
                    near[a].append(b)
                    near[b].append(a)
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


@pytest.mark.parametrize("blocks", [spelling.PASS_BLOCKS, spelling.CHUNK_BLOCKS // 1024])
def test_spelling_variants(spark, monkeypatch, blocks):
    # A small limit broadcasts the filters in many parts.
    if blocks < spelling.CHUNK_BLOCKS:
        monkeypatch.setattr(spelling, "CHUNK_BLOCKS", blocks)
        monkeypatch.setattr(spelling, "PASS_BLOCKS", 16 * blocks)
    texts = misspelt_texts()
    ids = [None if i % 50 == 0 else i // 2 * 1000 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "clash", 1, 1) for i, t in zip(ids, texts)], DOCS).repartition(3)
    want = expected_variants(texts, ids)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert got == want
    assert sum(1 for x in want.values() if x[0] and x[1] != x[0]) >= 2 and max(len(w) for w in want) > 80_000


def test_no_words_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], DOCS)).collect() == []
    assert spelling_variants(spark.createDataFrame([(1, None, "", 1, 1), (2, "ab 12", "", 1, 1)], DOCS)).collect() == []


def test_leading_eigenpairs():
    r = np.random.default_rng(3)
    for dim in (1, 5, 30, 200):
        turn = np.linalg.qr(r.standard_normal((dim, dim)))[0]
        value = np.arange(1, dim + 1) ** -0.5
        matrix = (turn * value) @ turn.T
        got, vectors = leading_eigenpairs(lambda v: matrix @ v, dim, 8)
        assert np.abs(got - value[:8]).max() < 1e-13
        assert np.abs(np.abs((vectors * turn[:, :8]).sum(axis=0)) - 1).max() < 1e-12


def made_up_vectors():
    r = np.random.default_rng(5)
    rows = (r.standard_normal((300, 12)) * np.arange(1, 13) ** -0.5 + r.standard_normal(12)).astype(np.float32)
    odd = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [math.nan], [math.inf] + [0.0] * 11, [3e38] * 12, [1.0] * 5]
    return rows.tolist() + rows[:5].tolist() + odd


def test_passes_over_many_small_files_take_few_tasks(spark):
    rows = [(np.array([[i, 2 * i]], "<i8").tobytes(),) for i in range(90)]
    data = Vectors(spark.createDataFrame(rows, "x binary").repartition(90), 2)
    assert data.n == 90 and data.sums.tolist() == [4005, 8010]
    assert data._rows.getNumPartitions() <= TASKS_A_CORE * spark.sparkContext.defaultParallelism


def test_whitened_vectors(spark):
    given = made_up_vectors()
    ids = [None if i == 3 else i // 2 for i in range(len(given))]
    df = spark.createDataFrame([(i, v, 1, 1, 1) for i, v in zip(ids, given)], VECTORS).repartition(4)
    got = whiten(df).collect()
    x = np.floor(1024 * np.array(given[:305])).astype(int) + 100_000
    n, s = len(x), x.sum(axis=0)
    c = x - s / n
    value, vector = np.linalg.eigh(c.T @ c / n)
    value, vector = value[::-1][:8], vector[:, ::-1][:, :8]
    assert len(got) == 8 * n
    white = c @ vector / np.sqrt(value)
    sign = {}
    expected = {}
    for i, row, w in zip(ids, x.tolist(), white):
        deviation = sum((n * a - int(b)) ** 2 for a, b in zip(row, s))
        for k in range(8):
            expected.setdefault((i, k + 1, deviation), []).append(w[k])
    for r in got:
        w = expected[r.vec_id, r.component, r.deviation][0]
        sign.setdefault(r.component, np.sign(w) * np.sign(r.whitened))
        assert abs(w - sign[r.component] * r.whitened) < 1e-9
        assert r.n == n and r.identity_error < 1e-9
        assert abs(r.explained / (value[r.component - 1] / np.trace(c.T @ c / n)) - 1) < 1e-9


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0, 3.0], 1, 1, 1) for i in range(3)], VECTORS)
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in whiten(same).collect()] == [
        (3, 0, None, None, None)] * 9
    line = spark.createDataFrame([(i, [1.0 * i, 2.0], 1, 1, 1) for i in range(3)], VECTORS)
    assert {(r.vec_id, r.component): r.whitened is None for r in whiten(line).collect()} == {
        (i, k): k == 2 for i in range(3) for k in (1, 2)}
    assert whiten(same.limit(0)).collect() == []
    assert whiten(spark.createDataFrame([(1, None, 1, 1, 1), (2, [None], 1, 1, 1)], VECTORS)).collect() == []


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    r = random.Random(2)
    parts = ["a", " ", "  ", "▁", "▁▁", "\n", "\t", "é", "é", "the", "ing", "1", "23", "<s>", "</s>",
             "<0x41>", "日本", "語", "ሴ", "😀", "🧑🏽", "\x00", "﻿", "İ", "in", "er", "."]
    return [None, "", " ", "x" * 30_000, " " * 5_001, "日本" * 3_000, "the end.\n" * 100_000] + [
        "".join(r.choices(parts, k=r.randint(1, 60))) for _ in range(2_000)]


def test_token_counts_equal_the_library(spark, model_path):
    from sentencepiece import SentencePieceProcessor
    texts = odd_texts()
    ids = [None if i == 5 else i // 2 for i in range(len(texts))]
    rows = count_tokens(spark.createDataFrame([(i, t, "", 1, 1) for i, t in zip(ids, texts)], DOCS).repartition(4),
                        model_path).collect()
    library = SentencePieceProcessor(model_file=model_path)
    want = Counter()
    for i, t in zip(ids, texts):
        n = len(library.encode(t or ""))
        want[i, len((t or "").encode()), n, n > 4096] += 1
    assert Counter(map(tuple, rows)) == want
    assert count_tokens(spark.createDataFrame([], DOCS), model_path).collect() == []


def test_merges_from_the_lowest_rank_and_the_left(model_path):
    assert merged_count("aaaaa", {"a": 0, "aa": 1}) == 3
    assert merged_count("abc", {"a": 0, "b": 0, "c": 0, "ab": 2, "bc": 1, "abc": 3}) == 1
    assert merged_count("é", {}) == 2 and merged_count("", {}) == 0
    assert " " in piece_ranks(model_path)
