"""Remove passages that an earlier document already has, to the byte.

Every string of LENGTH bytes that also starts in a document of smaller id is
to go.  As in prefix doubling, strings are ranked by growing prefixes, and
what is unique at one length is not looked at again:

1. Of the short strings inside each LENGTH-byte window, the one of smallest
   hash stands for the window.  Equal windows have equal ones, and neighbours
   mostly share theirs, so few have to be compared between documents.
2. A run of windows with one such string is a phrase, and some PHRASES
   phrases in a row make a section, whose bounds depend on its text alone.
   Equal sections are ranked by their first document; all later ones are
   covered, and only the first goes on.  So copies of a text cost little.
3. Phrases whose short string several documents have are brought together by
   that string, with their text.  There the single windows are compared, so a
   window never is a row of its own.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.store import dealt, discard, shuffles_deleted, written
from wearlytics.llm.words import Spans, mix, pieces, text_bytes

LENGTH = 50
SHORT = 24
#: Phrases in a section, on average.
PHRASES = 32
#: Bits of the filters that tell tasks which short strings still matter.
FILTER_BITS = 28
BLOCK_BITS = 20
PARTS = 4
#: Passes over the texts that bring phrases together, each for its share of the short strings.
PASSES = 2
#: Different windows around one short string that a task compares by itself.
MAX_WINDOWS = 1 << 20
#: Texts are read in pieces of so many bytes, whose arrays stay in the processor's cache.
PIECE = 1 << 18

SEEN = "block int, one binary, several binary"
PHRASE = "short long, doc_id long, first int, n int, text binary"
REPEAT = "content long, doc_id long, first int, n int"


def phrases(spans: Spans, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one least short string: its hash, text, first window, windows."""
    n = len(spans.data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    begin = np.arange(len(spans.data) - SHORT + 1)
    least = spans.span_hash(begin, begin + SHORT)
    reach, width = 1, LENGTH - SHORT + 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[:n]
    inside = at[text + 1] - np.arange(n) >= LENGTH
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    stop = np.append(np.flatnonzero(new | ~inside), n)
    last = stop[np.searchsorted(stop, first, "right")]
    return least[first], text[first], first, last - first


def sections(spans: Spans, short: np.ndarray, text: np.ndarray, first: np.ndarray,
             n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of phrases: their content's hash, text, first window, windows and phrases."""
    new = (short % np.uint64(PHRASES) == 0) | (np.diff(text, prepend=-1) != 0)
    head = np.flatnonzero(new)
    size = np.diff(head, append=len(short))
    begin, tail = first[head], head + size - 1
    end = first[tail] + n[tail]
    return spans.span_hash(begin, end + LENGTH - 1), text[head], begin, end - begin, size


def _slot(short: np.ndarray) -> np.ndarray:
    return (mix(short + np.uint64(1)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _has(bits: np.ndarray, short: np.ndarray) -> np.ndarray:
    return _marked(bits, _slot(short))


def _marked(bits: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)


def _section_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, PIECE):
        data, at = text_bytes(batch.column("text"))
        spans = Spans(data)
        content, text, first, n, _ = sections(spans, *phrases(spans, at))
        yield pa.record_batch(
            [pa.array(content.view(np.int64)), pa.array(batch.column("doc_id").to_numpy()[text]),
             pa.array((first - at[text]).astype(np.int32)), pa.array(n.astype(np.int32))],
            ["content", "doc_id", "first", "n"])


def _new_phrases(begun: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Phrases in sections that no earlier document has: the texts' spans and starts, then
    each phrase's short string, doc_id, text, first window and windows."""
    for batch in pieces(batches, PIECE):
        data, at = text_bytes(batch.column("text"))
        spans, ids = Spans(data), batch.column("doc_id").to_numpy()
        short, text, first, n = phrases(spans, at)
        content, of, _, _, size = sections(spans, short, text, first, n)
        keep = np.repeat(_has(begun, _pair(content, ids[of])), size)
        short, text, first, n = (x[keep] for x in (short, text, first, n))
        yield spans, at, short, ids[text], text, first, n


class _Seen:
    """Bitmaps of the slots that one document has, and of those that several have."""

    def __init__(self):
        self.bits = np.zeros((2, 1 << (FILTER_BITS - 3)), np.uint8)

    def add(self, slot: np.ndarray, text: np.ndarray) -> None:
        """Add the slots of whole documents, each with the number of its text."""
        pair = np.sort(slot << 17 | text)
        pair = pair[np.diff(pair, prepend=-1) != 0]
        slot = pair >> 17
        if len(slot):
            again = slot[1:][slot[1:] == slot[:-1]]
            self._set(1, slot[_marked(self.bits[0], slot)])
            self._set(1, again)
            self._set(0, slot)

    def _set(self, which: int, slot: np.ndarray) -> None:
        if len(slot):
            head = np.flatnonzero(np.diff(slot >> 3, prepend=-1))
            flags = np.uint8(128) >> (slot & 7).astype(np.uint8)
            self.bits[which][slot[head] >> 3] |= np.bitwise_or.reduceat(flags, head)

    def rows(self) -> Iterator[pa.RecordBatch]:
        for i, (one, several) in enumerate(zip(*self.bits.reshape(2, -1, 1 << (BLOCK_BITS - 3)))):
            if one.any():
                yield pa.record_batch([pa.array([i], pa.int32()), *(pa.array([zlib.compress(x, 1)]) for x in (one, several))],
                                      ["block", "one", "several"])


def _several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the tasks' bitmaps block by block: slots that several documents have."""
    found = {}
    for batch in batches:
        for row in batch.to_pylist():
            one, several = (np.frombuffer(zlib.decompress(row[x]), np.uint8) for x in ("one", "several"))
            before = found.get(row["block"])
            found[row["block"]] = ((one, several) if before is None else
                                   (before[0] | one, before[1] | several | before[0] & one))
    for block, (_, several) in found.items():
        yield pa.record_batch([pa.array([block], pa.int32()), pa.array([zlib.compress(several, 1)])], ["block", "bits"])


def _short_strings(begun):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen()
        for _, _, short, _, text, _, _ in _new_phrases(_bitmap(begun), batches):
            seen.add(_slot(short), text)
        yield from seen.rows()
    return run


def _phrase_rows(begun, shared, turn: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _bitmap(shared)
        for spans, at, short, ids, text, first, n in _new_phrases(_bitmap(begun), batches):
            keep = ((short >> np.uint64(8)) % np.uint64(PASSES) == turn) & _has(wanted, short)
            short, ids, text, first, n = (x[keep] for x in (short, ids, text, first, n))
            size = n + LENGTH - 1
            end = np.cumsum(size)
            data = spans.data[np.arange(size.sum()) + np.repeat(first - end + size, size)]
            offsets = np.concatenate([[0], end]).astype(np.int32)
            yield pa.record_batch(
                [pa.array(short.view(np.int64)), pa.array(ids), pa.array((first - at[text]).astype(np.int32)),
                 pa.array(n.astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(data)])],
                ["short", "doc_id", "first", "n", "text"])
    return run


def _repeat_rows(content: np.ndarray | None, ids: np.ndarray, first: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.nulls(len(ids), pa.int64()) if content is None else pa.array(content.view(np.int64)),
         pa.array(ids), pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32))],
        ["content", "doc_id", "first", "n"])


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that an earlier document has, from phrases in order of short string and doc_id.

    Only the short string that a batch ends with can go on in the next one, so
    its windows are remembered with their first documents.  If they become more
    than MAX_WINDOWS, they and all later ones are returned with their content,
    to be compared elsewhere.
    """
    seen, low, last, passed_on = np.zeros(0, np.uint64), np.zeros(0, np.int64), None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        short, ids, first, n = (batch.column(x).to_numpy() for x in ("short", "doc_id", "first", "n"))
        data, at = text_bytes(batch.column("text"))
        of = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        content = Spans(data).span_hash(at[of] + offset, at[of] + offset + LENGTH)
        if passed_on is not None:
            loose = short[of] == passed_on
            yield _repeat_rows(content[loose], ids[of[loose]], (first[of] + offset)[loose], np.ones(loose.sum()))
            content, of, offset = (x[~loose] for x in (content, of, offset))

        known = len(seen)
        content, doc = np.concatenate([seen, content]), np.concatenate([low, ids[of]])
        string = np.concatenate([np.full(known, last or 0), short[of]])
        order = np.argsort(content)
        new = np.ones(len(order), bool)
        new[1:] = content[order[1:]] != content[order[:-1]]
        head = np.flatnonzero(new)
        lowest = np.minimum.reduceat(doc[order], head) if len(head) else doc
        later = np.zeros(len(order), bool)
        later[order] = doc[order] > lowest[np.cumsum(new) - 1]
        found = np.flatnonzero(later[known:])
        run = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(of[found], prepend=-1) != 0))
        start = found[run]
        yield _repeat_rows(None, ids[of[start]], first[of[start]] + offset[start], np.diff(run, append=len(found)))

        last = short[-1]
        mine = string[order[head]] == last
        seen, low = content[order[head]][mine], lowest[mine]
        if len(seen) > MAX_WINDOWS:
            yield _repeat_rows(seen, low, np.zeros(len(seen)), np.zeros(len(seen)))
            seen, low, passed_on = seen[:0], low[:0], last


def _bitmap(sent) -> np.ndarray:
    """The bitmap that a broadcast holds as compressed blocks."""
    out = np.zeros((1 << (FILTER_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for block, bits in sent.value.items():
        out[block] = np.frombuffer(zlib.decompress(bits), np.uint8)
    return out.ravel()


def _pair(content: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """One hash of a phrase and a document that has it."""
    return mix(content + mix(ids.astype(np.uint64)))


def _pair_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair = _pair(batch.column("content").to_numpy().view(np.uint64), batch.column("low").to_numpy())
        yield pa.record_batch([pa.array(_slot(pair).astype(np.int32))], ["slot"])


def _bits(table: pa.Table) -> pa.Table:
    flags = np.zeros(1 << BLOCK_BITS, np.uint8)
    flags[table.column("slot").to_numpy() & ((1 << BLOCK_BITS) - 1)] = 1
    return pa.table({"block": table.column("block")[:1], "bits": pa.array([zlib.compress(np.packbits(flags), 1)], pa.binary())})


def _filter(slots: DataFrame):
    """Broadcast a bitmap of fixed size that holds these slots."""
    return _sent(slots.withColumn("block", F.shiftright("slot", BLOCK_BITS)).groupBy("block")
                 .applyInArrow(_bits, "block int, bits binary"))


def _shared_filter(seen: DataFrame):
    """Broadcast a bitmap of the slots that several documents have, from the tasks' bitmaps."""
    return _sent(seen.repartition("block").mapInArrow(_several, "block int, bits binary"))


def _sent(blocks: DataFrame):
    """Broadcast a bitmap in compressed blocks, which take little room while few bits are set."""
    with shuffles_deleted(blocks.sparkSession):
        found = blocks.collect()
    return blocks.sparkSession.sparkContext.broadcast({row["block"]: bytes(row["bits"]) for row in found})


def _first_pairs(rows: DataFrame) -> DataFrame:
    """Slots of each content with the first document that has it."""
    return rows.groupBy("content", "n").agg(F.min("doc_id").alias("low")).mapInArrow(_pair_slots, "slot int")


def _later(rows: DataFrame) -> DataFrame:
    """Rows whose content an earlier document has as well."""
    same = [c for c in ("content", "n") if c in rows.columns]
    first = (rows.groupBy(*same).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
             .where("low < high").select(*same, "low"))
    return rows.join(dealt(first), same).where("doc_id > low")


def _cuts(rows: DataFrame) -> list[DataFrame]:
    """Where ``rows`` repeat an earlier document: doc_id, first window, windows. Deletes ``rows``.

    Contents are compared in PARTS parts, one after the other, so that only
    one part is shuffled at a time.
    """
    found = [written(_later(rows.where(F.pmod("content", F.lit(PARTS)) == part)).select("doc_id", "first", "n"), "cuts")
             for part in range(PARTS)]
    discard(rows)
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, PIECE):
        data, at = text_bytes(batch.column("text"))
        rows = []
        for i, runs in enumerate(batch.column("runs")):
            text = data[at[i]:at[i + 1]]
            edge = np.zeros(len(text) + 1, np.int64)
            if runs.is_valid:
                first = runs.values.field("first").to_numpy()
                stop = np.minimum(first + runs.values.field("n").to_numpy() + LENGTH - 1, len(text))
                np.add.at(edge, np.minimum(first, len(text)), 1)
                np.subtract.at(edge, stop, 1)
            gone = np.cumsum(edge[:-1]) > 0
            kept = text[~gone].tobytes()
            rows.append((len(text), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)),
                         hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace")))
        n_bytes, removed, spans, digest, kept = zip(*rows)
        yield pa.record_batch([batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(spans, pa.int64()), pa.array(digest), pa.array(kept, pa.string())],
                              ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text what earlier documents have, in runs of LENGTH bytes or more.

    A byte goes if it lies in a string of LENGTH UTF-8 bytes that also starts
    in a document with a smaller doc_id, judged on the texts as given.
    Returns doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` of the remaining bytes and ``kept_text``; a character cut
    in half is shown as a replacement character there.

    A null text is empty.  Repeats within a text or a doc_id stay.  Rows with
    one doc_id must have one text.  Rows without a doc_id are left out; other
    columns are ignored.

    Two bitmaps of fixed size carry what tasks must know of the whole corpus.
    They may let through too much, which costs time but changes no result: at
    worst, all phrases are compared, in PASSES shares of a few times the texts'
    size.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    whole = written(docs.mapInArrow(_section_rows, "content long, doc_id long, first int, n int"), "sections")
    begun = _filter(_first_pairs(whole))
    shared = _shared_filter(docs.mapInArrow(_short_strings(begun), SEEN))
    found = _cuts(whole)
    repeats = [written(docs.mapInArrow(_phrase_rows(begun, shared, turn), PHRASE)
                       .repartition("short").sortWithinPartitions("short", "doc_id")
                       .mapInArrow(_repeated_windows, REPEAT), "repeats") for turn in range(PASSES)]
    for one in begun, shared:
        one.destroy()
    repeats = reduce(DataFrame.unionByName, repeats)
    found.append(repeats.where("content is null").select("doc_id", "first", "n"))
    loose = written(repeats.where("content is not null").drop("n"), "windows")
    found.append(_later(loose).select("doc_id", "first", F.lit(1).alias("n")))
    runs = reduce(DataFrame.unionByName, found).groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    return docs.join(runs, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
