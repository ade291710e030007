"""Corpus operators against brute-force versions on small made-up rows."""

import gzip
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from wearlytics.llm import near_text, repeated_text, text_model, warc
from wearlytics.llm.components import components
from wearlytics.llm.mixing import MISSED, largest_budget, mix_sources, rake
from wearlytics.llm.near_text import near_duplicates
from wearlytics.llm.near_vectors import near_vectors
from wearlytics.llm.packing import END_ID, SEQUENCE, pack, pack_documents
from wearlytics.llm.private_data import pseudonymize
from wearlytics.llm.quality_rules import judge_quality
from wearlytics.llm.repeated_text import remove_repeats
from wearlytics.llm.resampling import largest, resample, select_quality
from wearlytics.llm.text_model import score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {65 + i: 97 + i for i in range(26)}
SCHEMA = "doc_id long, text string, lang string, source string, cluster string, content int"


def made_up_texts():
    """Random prose with copies, near copies, shared passages and odd texts, all invented."""
    r = random.Random(4)
    names = ["ba", "ko", "Lu", "né", "sti", "ver", "ough", "ö"]
    words = ["".join(r.choices(names, k=r.randint(1, 4))) for _ in range(300)]
    texts = [" ".join(r.choices(words, k=r.randint(1, 160))) for _ in range(60)]
    shared = " ".join(r.choices(words, k=30))
    for i in range(20):
        copy = texts[i].split(" ")
        copy[r.randrange(len(copy))] = "changed"
        texts += [texts[i], " ".join(copy), f"{texts[-i - 1]} {shared} {texts[i + 30]}"]
    return texts + [None, "", " \n\t ", "one", "one two three", "x" * 120, "x" * 120 + "é", "a b " * 4000,
                    "line one here\nline one here\n\nline one here", "İ ß\x0b\x1c   ok"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], f"s{i % 2}", "clash", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def reachable(n, linked):
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_components(spark):
    r = random.Random(1)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(300, 340)]
    got = {x.node: x.component for x in components(
        spark.createDataFrame(links + [(5, None)], "a long, b long")).collect()}
    low = reachable(341, links)
    assert got == {i: low[i] for a, b in links if a != b for i in (a, b) if low[i] != i}


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates(docs, width):
    texts, sets = made_up_texts(), []
    for t in texts:
        w = WORD.findall((t or "").translate(LOWER))
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    linked = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    low = reachable(len(texts), linked)
    got = by_id(near_duplicates(docs, width))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), low[i], low[i] == i) for i, s in enumerate(sets)}


def test_texts_with_much_in_common_are_no_candidates(spark, monkeypatch):
    # Made-up sets of similarity 0.3: 46 % of each is the same in all. Each tenth has a near copy.
    r = np.random.default_rng(3)
    common, sets = r.integers(0, 1 << 46, 92), []
    for i in range(2000):
        sets.append(np.concatenate([common, r.integers(0, 1 << 46, 108)]))
        if i % 10 == 0:
            sets.append(np.append(sets[-1][:-4], r.integers(0, 1 << 46, 4)))
    samples = near_text.min_hashes(np.concatenate(sets), np.arange(len(sets) + 1) * 200)
    rows = [(i, [hash((k, *s[k:k + 4].tolist())) for k in range(0, 128, 4)], bytearray(x.tobytes()))
            for i, (s, x) in enumerate(zip(samples, near_text.odd_sketches(samples)))]
    monkeypatch.setattr(near_text, "PART_DOCS", 20)
    signed = spark.createDataFrame(rows, "doc_id long, bands array<long>, sketch binary")
    sizes = Counter(r.component for r in components(near_text.candidate_links(signed, 80)).collect())
    assert 200 <= len(sizes) < 220 and max(sizes.values()) < 5


def test_one_text_counts_for_a_repeated_document(spark):
    a, b, c = ("".join(f"{x}{i} " for i in range(40)) for x in "abc")
    rows = [(1, a), (1, None), (2, a + "end"), (3, b), (3, c), (4, b + "end"), (5, c + "end"), (5, ""), (6, c + "end")]
    got = by_id(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert len(got) == 6 and all(r.n_shingles in (0, 36, 37) for r in got.values())
    # Documents 4 and 6 are never linked: at most one of the two texts of document 3 counts.
    assert got[4].component_id != got[6].component_id


def test_repeats_are_removed_to_the_byte(docs):
    seen, got = set(), by_id(remove_repeats(docs))
    for i, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        grams = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = bytearray(len(data))
        for p, gram in enumerate(grams):
            if gram in seen:
                gone[p:p + 50] = b"\1" * 50
        seen.update(grams)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        runs = sum(1 for p in range(len(data)) if gone[p] and not (p and gone[p - 1]))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (
            len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("limit", [10, 1 << 20])
def test_windows_around_one_short_string_are_compared_in_runs(monkeypatch, limit):
    monkeypatch.setattr(repeated_text, "MAX_WINDOWS", limit)
    r = random.Random(5)
    edges = ["".join(r.choices("ab", k=26)) for _ in range(4)]
    texts = [r.choice(edges)[r.randrange(26):] + "-" * 24 + r.choice(edges)[:26] for _ in range(60)]
    rows = [(7, i // 2, i % 2 * 1000, len(t) - 49, t.encode()) for i, t in enumerate(texts) if len(t) >= 50]
    schema = pa.schema([("short", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int32()), ("n", pa.int32()), ("text", pa.binary())])
    batches = pa.table([list(x) for x in zip(*rows)], schema=schema).to_batches(max_chunksize=7)
    found = pa.Table.from_batches(repeated_text._repeated_windows(iter(batches))).to_pylist()
    runs = [x for x in found if x["content"] is None]
    loose = [x for x in found if x["content"] is not None]
    assert bool(loose) == (limit == 10)
    low = {}
    for x in loose:
        low[x["content"]] = min(x["doc_id"], low.get(x["content"], x["doc_id"]))
    got = {(x["doc_id"], x["first"] + k) for x in runs for k in range(x["n"])}
    got |= {(x["doc_id"], x["first"]) for x in loose if x["doc_id"] > low[x["content"]]}
    begun = {}
    for _, doc, _, n, text in rows:
        for k in range(n):
            begun.setdefault(text[k:k + 50], doc)
    wanted = {(doc, first + k) for _, doc, first, n, text in rows for k in range(n) if begun[text[k:k + 50]] < doc}
    assert got == wanted and len(wanted) > 100
    assert loose or len(runs) * 3 < len(wanted)


def test_quality_counts_and_verdicts(spark, docs):
    # The labels are made up: shouted texts are bad.
    rows = [(i, (t or "").upper() + "!!" if i % 3 == 0 else t) for i, t in enumerate(made_up_texts()[:60])]
    labelled = spark.createDataFrame([(1000 + i, t) for i, t in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(1000 + i, int(i % 3 != 0)) for i, _ in rows] + [(None, 1), (7, None)],
                                   "doc_id long, quality int")
    got = by_id(judge_quality(docs.select("doc_id", "text").unionByName(labelled), labels))
    for i, text in enumerate(made_up_texts()):
        text = text or ""
        w = WORD.findall(text)
        three = Counter(zip(w, w[1:], w[2:]))
        again = {i + k for i in range(len(w) - 2) if three[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w))
    judged = [(r.probability >= 0.5) == (i % 3 != 0) for i, t in rows if t for r in [got[1000 + i]] if r.n_words > 20]
    assert np.mean(judged) > 0.9
    assert all(r.kept or r.base_failed for r in judge_quality(docs, labels.limit(0)).collect())


def test_packing_covers_every_token_once(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = tokenizers.Tokenizer.from_file(path)
    rows = pack_documents(docs, path).collect()
    for i, text in enumerate(made_up_texts()):
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [END_ID], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(n <= SEQUENCE and n & (n - 1) == 0 for n in ends.values())


def test_pack_balances_cost():
    lengths = np.random.default_rng(2).integers(1, 3000, 400)
    placed = pack(lengths)
    assert sum(p[2] for p in placed) == lengths.sum()
    cost = Counter()
    for _, _, n, s, _ in placed:
        cost[s] += n + n * n / SEQUENCE
    assert max(cost.values()) <= 2 * SEQUENCE


def test_near_vectors(spark):
    r = np.random.default_rng(3)
    base = r.normal(size=(60, 12))
    rows = [(i, base[i % 60] + r.normal(size=12) * 0.09 * (i > 60), i % 2) for i in range(180)]
    rows = [(i, [float(np.float32(x)) for x in v], g) for i, v, g in rows]
    rows += [(200, None, 0), (201, [0.0] * 12, 0), (202, [float("nan")] * 12, 0), (203, [None] + [1.0] * 11, 0),
             (204, rows[0][1], None), (205, rows[0][1], 0), (206, rows[0][1], 0), (207, [], 0), (208, [1.0, 2.0], 0)]
    got = by_id(near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")), "vec_id")
    good = {i: (np.array(v), g) for i, v, g in rows if i not in range(200, 205) and v}
    linked = [(a, b) for a, (u, g) in good.items() for b, (v, h) in good.items()
              if a != b and g == h and len(u) == len(v) and u @ v / (u @ u * (v @ v)) ** 0.5 >= 0.98]
    n, low = Counter(a for a, _ in linked), reachable(209, linked)
    assert len(linked) > 40
    assert {i: (x.n_links, x.component_id, x.kept) for i, x in got.items()} == {
        i: (n[i], low[i], low[i] == i) for i, _, _ in rows}


def test_text_model_learns(docs):
    got = by_id(score_texts(docs, "doc_id % 7 = 2"))
    words = {i: WORD.findall((t or "").translate(LOWER)) + [None] for i, t in enumerate(made_up_texts())}
    seen = Counter(w for i, own in words.items() if i % 7 != 2 for w in own)
    n, v = sum(seen.values()), len(seen)
    for i, own in words.items():
        assert got[i].n_known == sum(seen[w] > 0 for w in own) and got[i].train_tokens == n
        assert got[i].base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in own))
    held = [r for i, r in got.items() if i % 7 == 2 and r.n_tokens > 20]
    assert all(0 < r.bits_per_byte < 5 for r in held)


def test_text_model_mixes_by_all_ngrams():
    letters = np.random.default_rng(5).integers(97, 123, 60_000, np.uint8).tobytes().decode()
    rows = pa.Table.from_batches(text_model._count(iter([pa.record_batch([pa.array([letters])], ["text"])])))
    grams = rows.filter(pc.equal(rows["kind"], text_model.GRAM))
    assert pc.sum(grams["n"]).as_py() == len(letters) + 2  # the blank and the text's end
    assert len(grams) > 59_000


def test_text_model_stores_less_than_its_ngrams():
    letters = np.random.default_rng(5).integers(97, 123, 60_000, np.uint8).tobytes().decode()
    rows = pa.Table.from_batches(text_model._count_and_learn(iter([pa.record_batch([pa.array([letters])], ["text"])])))
    assert len(rows) < 1000
    mixers = rows.filter(pc.equal(rows["kind"], text_model.MIXER))["data"].to_pylist()
    sets, inputs = text_model._Mixer().weights.shape
    seen = np.frombuffer(mixers[0])[sets * inputs:sets * (inputs + 1)]
    assert len(mixers) == 1 and seen.sum() > 8 * 59_000  # each bit of each n-gram


def test_counting_frees_what_a_piece_of_text_took():
    r = random.Random(6)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(3000)]
    batch = pa.record_batch([pa.array([" ".join(r.choices(words, k=4000)) for _ in range(200)])], ["text"])
    tracemalloc.start()
    try:
        for _ in text_model._count(iter([batch]), lambda *_: None):
            pass
        # The bit tables alone take 91 MB.
        assert tracemalloc.get_traced_memory()[1] < 165 << 20
    finally:
        tracemalloc.stop()


def test_rare_words_of_repeated_documents_count_once(spark):
    rows = [(1, "a a a b b c d"), (1, "a b x y z x y"), (2, "c d e e a"), (2, "c d e e a"), (3, "a q")]
    got = by_id(score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id = 3", frequent=2))
    counts = Counter(w for i, t in rows if i < 3 for w in t.split()) + Counter({None: 4})
    n, v = sum(counts.values()), len(counts)
    for i, r in got.items():
        fits = [(len(w), sum(x in counts for x in w), sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w))
                for w in ([*t.split(), None] for j, t in rows if i == j)]
        assert any((r.n_tokens, r.n_known) == f[:2] and abs(r.base_score - f[2]) < 1e-9 for f in fits), (i, r, fits)


def test_pseudonyms_keep_format_and_links(spark):
    # All personal data here is made up.
    text = ("pay 4316522678525456 or 4316 5226 7852 5456, not 4316522678525457; call +1 (323) 555-9830; from 10.1.2.3 "
            "and 300.1.1.1 on 2024-02-29 or 2024-02-31; ask a.b@x.example.com; password=abc123def456")
    df = spark.createDataFrame([(1, text, 5), (2, None, None), (3, "", 0), (4, "at 10.1.2.3.", 12), (5, "clean 12", 8)],
                               "doc_id long, text string, n_chars int")
    got, other = by_id(pseudonymize(df, "k")), by_id(pseudonymize(df, "l"))
    new = got[1].text
    assert [got[i].text for i in (2, 3, 5)] == [None, "", "clean 12"] and got[1].n_chars == len(new)
    for gone in ("4316522678525456", "555-9830", "10.1.2.3", "2024-02-29", "a.b@", "abc123"):
        assert gone not in new
    for left in ("4316522678525457", "300.1.1.1", "2024-02-31", "password="):
        assert left in new
    card, spaced = re.search(r"pay (\d{16}) or ([\d ]{19}),", new).groups()
    assert card == spaced.replace(" ", "")
    digits = [int(c) for c in card[::-1]]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert re.search(r"from ([\d.]+) ", new)[1] == got[4].text[3:-1]
    assert other[1].text != new


def test_long_secrets_are_replaced_whole(spark):
    # The token and the key are made up.
    token, key = "".join(f"Zq{i:03d}." for i in range(2000)), "".join(f"{i:04x}" for i in range(300))
    df = spark.createDataFrame([(1, f"see token={token} and {key}, done"), (2, f"key {key}")], "doc_id long, text string")
    got = by_id(pseudonymize(df, "k"))
    new, other = re.fullmatch(r"see token=([0-9a-f]+) and ([0-9a-f]+), done", got[1].text).groups()
    assert len(new) == len(token) and len(other) == len(key) and got[2].text == f"key {other}"
    assert not any(other[i:i + 16] in key for i in range(0, len(key), 4))
    assert len({new[i:i + 128] for i in range(0, len(new), 128)}) == -(-len(new) // 128)


def test_long_texts_and_the_key_in_plans(spark, capsys):
    mail = "a@b" + ".cd" * 350_000  # made up, as all values here
    df = spark.createDataFrame([(1, mail), (2, "a@b" + ".cd" * 3_000 + " on 2020-01-31 "), (3, None)], "doc_id long, text string")
    out = pseudonymize(df, "hidden-key")
    got = by_id(out)
    assert re.fullmatch("user[0-9a-f]{16}@example.invalid", got[1].text) and got[3].text is None
    assert re.fullmatch(r"user[0-9a-f]{16}@example.invalid on \d{4}-\d\d-\d\d ", got[2].text)
    assert out.columns == df.columns
    out.explain(True)
    assert "hidden-key" not in capsys.readouterr().out


def test_dates_are_permuted(spark):
    days = spark.range(73_000).selectExpr("id as doc_id", "cast(date_add(date'1900-01-01', cast(id as int)) as string) as text")
    assert pseudonymize(days, "k").select("text").distinct().count() == 73_000


def test_archives_round_trip(spark, tmp_path):
    noise = random.Random(5)
    large = "".join(chr(noise.randrange(33, 1000)) for _ in range(3000))
    html = [large, None, "", "small", "small", large, "<p>é</p>", "y" * 999, "y" * 999, "z" * 1000, "z" * 1000]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://x.example/{i} \n", t) for i, t in enumerate(html)],
                                  "page_id long, url string, html string")
    got = by_id(warc.archive_round_trip(pages), "page_id")
    for i, t in enumerate(html):
        data = (t or "").encode()
        last = max(k for k, u in enumerate(html) if (u or "") == (t or "")) if len(data) >= 1000 else i
        assert tuple(got[i])[:5] == (i, len(data), hashlib.sha1(data).hexdigest(),
                                     "response" if last == i else "revisit", None if last == i else last)
    # Any split gives each record once, and damaged bytes are passed over.
    path = tmp_path / "a.warc.gz"
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:r:%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    members = [gzip.compress(record % i) for i in range(40)]
    path.write_bytes(b"\x1f\x8b\x08junk" + b"".join(members[:20]) + b"\x1f\x8b\x08" + b"".join(members[20:]))
    files = spark.createDataFrame([(f"file://{path}", path.stat().st_size)], "path string, size long")
    for split in (50, 1000, 1 << 20):
        rows = warc.read_archives(files, split).collect()
        assert sorted(r.record_id for r in rows) == sorted(f"urn:r:{i}" for i in range(40))
        assert all(bytes(r.payload) == b"abc" for r in rows)


def test_largest_is_exact(spark):
    keys = [(i, float(v)) for i, v in enumerate(np.random.default_rng(1).normal(size=40000).round(2))]
    df = spark.createDataFrame(keys, "doc_id long, key double")
    for k in (0, 1, 12345, 39999, 50000):
        got = largest(df, k).collect()
        assert sorted(r.key for r in got) == sorted(v for _, v in keys)[max(0, len(keys) - k):]


def test_resampling_prefers_the_target(spark):
    # Two made-up kinds of text; the target is one of them.
    r = random.Random(6)
    rows = [(i, " ".join(r.choices(["alpha", "beta", "gamma"] if i % 2 else ["uno", "dos", "tres"], k=40)))
            for i in range(200)] + [(500, None), (501, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = resample(df, df.where("doc_id % 2 = 1 and doc_id < 50"), 0.5).where("kept").collect()
    assert len(got) == 101 and sum(x.doc_id % 2 for x in got) >= 99


def test_toxic_documents_go_however_good_the_rest(spark):
    # All texts are made up; "grubble" and "snarkwit" stand for insults.
    r = random.Random(7)
    rows = []
    for i in range(400):
        words = r.choices(["alpha", "beta", "gamma", "delta", "kappa"], k=r.randint(60, 600))
        if i % 5 == 0:
            words[r.randrange(len(words))] = r.choice(["Grubble!", "snarkwit,"])
        rows.append((i, " ".join(f"{w}{r.randrange(40)}" if w.islower() and w.isalpha() else w for w in words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    for got in (select_quality(df, labels), judge_quality(df, labels)):
        assert {x.doc_id for x in got.where("not kept").collect()} >= set(range(0, 400, 5))
    assert select_quality(df, labels).where("kept").count() == 320


def test_raking_meets_the_targets():
    r = np.random.default_rng(8)
    tokens, a, b = r.integers(100, 1000, 40).astype(float), np.arange(40) % 4, np.arange(40) // 10
    targets = [np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.25] * 4)]
    rate = rake(tokens, [a, b], targets, 0.3 * tokens.sum())
    assert rate.max() <= 1
    for group, target in zip((a, b), targets):
        assert np.bincount(group, rate * tokens) / (rate @ tokens) == pytest.approx(target, abs=1e-3)


def test_largest_budget_takes_what_the_targets_allow():
    tokens, group = np.array([300.0, 500.0, 200.0]), np.arange(3)
    assert largest_budget(tokens, [group], [tokens / 1000]) == 1000
    # The scarcest group is taken whole: 200 tokens are a quarter of 800, or of a little more with MISSED.
    assert 800 <= largest_budget(tokens, [group], [np.array([0.3, 0.45, 0.25])]) <= 200 / (0.25 - 2 * MISSED) + 1


def test_mixing_draws_all_if_the_targets_allow(spark):
    df = spark.createDataFrame([(i, "word " * 50, f"s{i % 4}", "en") for i in range(200)],
                               "doc_id long, text string, source string, lang string")
    assert mix_sources(df, keep=None).where("kept").count() == 200


def test_mixing_keeps_every_row(docs):
    rows = mix_sources(docs, keep=0.5).collect()
    assert len(rows) == len(made_up_texts()) and all(0 <= r.probability <= 1 for r in rows)
    assert {r.lang for r in rows} == {None, "en", "de"}


def test_every_source_has_its_own_share(spark):
    # 300 large made-up sources and 300 small ones, of 1 to 2 in a hundred of their size.
    rows = [(i * 10 + k, "word " * (400 if i < 300 else 4 + i % 5), f"site{i}.example", "en") for i in range(600) for k in range(10)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    rates = {r.source: r.probability for r in mix_sources(df, keep=0.2).collect()}
    assert rates["site304.example"] < rates["site300.example"] and rates["site0.example"] < rates["site304.example"]
    named = {"source": {"site0.example": 0.99, "site599.example": 0.01}}
    rows = mix_sources(df, keep=0.001, targets=named).collect()
    assert {r.source for r in rows if r.probability > 0} == {"site0.example", "site599.example"}


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for df in (near_duplicates(nothing), remove_repeats(nothing), judge_quality(nothing, labels), mix_sources(nothing),
               score_texts(nothing, "false"), pseudonymize(nothing, "k"), resample(nothing, nothing, 0.5),
               near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
               warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string"))):
        assert df.collect() == []
