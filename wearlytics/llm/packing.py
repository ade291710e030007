"""Pack tokenized documents into training sequences of equal attention cost."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.words import Words, pieces

SEQUENCE = 2048
END_ID = 1
#: Tokens that a task packs at once.
GROUP_TOKENS = 1 << 21
#: New words that are tokenized in one call.
LEARN_WORDS = 20_000
#: Input splits that one task reads: a larger task tokenizes fewer words anew.
SPLITS_A_TASK = 3


class WordTokenizer:
    """Token ids of texts, with each distinct word tokenized once.

    The tokenizer must treat white space as a border between words and
    nothing else, so that a text's ids are those of its words in order.
    """

    def __init__(self, config: str):
        from tokenizers import Tokenizer
        self._model = Tokenizer.from_str(config)
        special = [x for x in json.loads(config).get("added_tokens") or [] if x["special"] and not x["normalized"]]
        self._border = special[0] if special else None
        #: Hashes of known words, ascending, and each one's number.
        self._known, self._number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._flat, self._at = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids in a row, and how many each has."""
        border = self._border
        if border is None or any(border["content"] in x for x in words):
            got = [x.ids for x in self._model.encode_batch_fast(words, add_special_tokens=False)]
            return np.array([i for x in got for i in x], np.uint32), np.array([len(x) for x in got], np.int64)
        # A special token between words costs less than a call for each.
        lines = [border["content"].join(words[i:i + 100]) + border["content"] for i in range(0, len(words), 100)]
        flat = np.concatenate([np.array(x.ids, np.uint32)
                               for x in self._model.encode_batch_fast(lines, add_special_tokens=False)])
        ends = np.flatnonzero(flat == border["id"])
        return flat[flat != border["id"]], np.diff(ends, prepend=-1) - 1

    def _learn(self, words: Words, hashes: np.ndarray, example: np.ndarray) -> None:
        data = words.data.tobytes()
        for at in range(0, len(example), LEARN_WORDS):
            part = example[at:at + LEARN_WORDS]
            flat, count = self._encode([data[a:b].decode() for a, b in
                                        zip(words.start[part].tolist(), words.end[part].tolist())])
            self._flat = np.concatenate([self._flat, flat])
            self._at = np.concatenate([self._at, self._at[-1] + np.cumsum(count)])
        known = np.concatenate([self._known, hashes])
        order = np.argsort(known, kind="stable")
        self._number = np.concatenate([self._number, len(self._known) + np.arange(len(hashes))])[order]
        self._known = known[order]

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, END_ID after each text, and where each text's ids start."""
        words = Words(column, lower=False)
        hashes, example, of = np.unique(words.hash, return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self._known, assume_unique=True)
        if new.any():
            self._learn(words, hashes[new], example[new])
        number = self._number[np.searchsorted(self._known, hashes)][of]
        count = self._at[number + 1] - self._at[number]
        before = np.concatenate([[0], np.cumsum(count)])
        at = before[words.first] + np.arange(len(words.first))
        out = np.full(at[-1], END_ID, np.uint32)
        place = np.ones(len(out), bool)
        place[at[1:] - 1] = False
        source = np.repeat(self._at[number] - before[:-1], count) + np.arange(before[-1])
        out[place] = self._flat[source]
        return out, at


def pack(lengths: np.ndarray, size: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these lengths: (document, start, length, sequence, offset).

    Whole sequences are cut from the front of long documents.  The rest goes,
    in descending length, to the sequence of lowest cost with room; the cost
    of a piece is its length plus its length squared over ``size``, for the
    linear and the attention part.  What finds no room is cut to fill the
    gaps.  The sequences' capacities add up to the tokens exactly: all are
    ``size`` long but for a few at the end, whose lengths are powers of two,
    so nothing is padded.
    """
    out, n = [], 0
    for i in np.flatnonzero(lengths >= size):
        for k in range(int(lengths[i]) // size):
            out.append((int(i), k * size, size, n, 0))
            n += 1
    rest = lengths % size
    whole, tail = divmod(int(rest.sum()), size)
    room = np.array([size] * whole + [1 << b for b in range(size.bit_length())[::-1] if tail >> b & 1], np.int64)
    capacity, cost = room.copy(), np.zeros(len(room))
    held = []
    for i in np.argsort(-rest, kind="stable"):
        length = int(rest[i])
        if not length:
            break
        s = int(np.where(room >= length, cost, np.inf).argmin())
        if room[s] < length:
            held.append((int(i), length))
            continue
        out.append((int(i), int(lengths[i]) - length, length, n + s, int(capacity[s] - room[s])))
        room[s] -= length
        cost[s] += length + length * length / size
    gaps = iter(np.flatnonzero(room)[np.argsort(cost[room > 0], kind="stable")].tolist())
    s = None
    for i, left in held:
        while left:
            if s is None or not room[s]:
                s = next(gaps)
            length = min(left, int(room[s]))
            out.append((i, int(lengths[i]) - left, length, n + s, int(capacity[s] - room[s])))
            room[s] -= length
            cost[s] += length + length * length / size
            left -= length
    return out


def _packed(config: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(config)
        sequence = TaskContext.get().partitionId() << 32
        docs, parts, lengths, tokens = [], [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            ids, size = np.concatenate(parts), np.concatenate(lengths)
            first = np.cumsum(size) - size
            placed = np.array(pack(size), np.int64).reshape(-1, 5)
            doc, start, length, own, offset = placed.T
            begin = first[doc] + start
            check = [zlib.crc32(ids[a:a + n].astype("<u4").tobytes()) for a, n in zip(begin, length)]
            names = pa.concat_arrays(docs).take(pa.array(doc))
            batch = pa.record_batch(
                [names, *(pa.array(x) for x in (start, length)), pa.array(check, pa.int64()),
                 pa.array(size[doc]), pa.array(own + sequence), pa.array(offset)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            sequence += int(own.max()) + 1
            for x in (docs, parts, lengths):
                x.clear()
            return batch

        for batch in pieces(batches):
            ids, at = tokenizer.ids(batch.column("text"))
            docs.append(batch.column("doc_id"))
            parts.append(ids)
            lengths.append(np.diff(at))
            tokens += len(ids)
            if tokens >= GROUP_TOKENS:
                yield flush()
                tokens = 0
        if docs:
            yield flush()
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize whole texts and pack them into sequences of SEQUENCE tokens.

    Each document's ids are followed by END_ID.  Returns a row per piece:
    doc_id, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    Each task packs its own documents in groups, so no text is moved, and a
    repeated task gives the same sequences.  A null, empty or blank text is
    END_ID alone.  Repeated rows and rows without a doc_id are documents of
    their own.  Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        config = f.read()
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, docs.rdd.getNumPartitions() // SPLITS_A_TASK)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").coalesce(tasks).mapInArrow(
        _packed(config), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long")
