"""Group the spelling variants of a corpus's words.

Two words are near if one edit turns one into the other. The possible edits
of every word are looked up in Bloom filters of the vocabulary, and only the
hits are joined with the vocabulary itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.store import dealt, written
from wearlytics.llm.words import mix, pieces, text_bytes

#: One run in so many loses a code point, by the checksum of its document and text.
NOISE = 97
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: Words of this many code points or more share a filter.
LONGEST_SHARD = 40
#: Vocabulary words for each 64-bit block of a filter, and bits that a word sets in its block.
WORDS_A_BLOCK, WORD_BITS = 3, 4
#: Blocks that are broadcast at a time (32 MB), and those put together by one task group.
PASS_BLOCKS, CHUNK_BLOCKS = 1 << 22, 1 << 13
#: Code points of words that are edited at once.
EDITED = 1 << 18

#: Letters of a word as Latin-1 bytes, after lower-casing A to Z.
ALPHABET = np.r_[97:123, 0xC0:0x100].astype(np.uint8)
_LETTER = np.zeros(256, bool)
_LETTER[np.r_[65:91, 97:123]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _checksum_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CHECKSUM = _checksum_table()


def checksums(first: np.ndarray, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``, carried on from the checksums ``first``."""
    order = np.argsort(-length, kind="stable")
    state, start, length = ~first[order].astype(np.uint32), start[order], length[order]
    at = 0
    while (going := int(np.searchsorted(-length, -at, "left"))) > 16:
        state[:going] = _CHECKSUM[(state[:going] ^ data[start[:going] + at]) & 0xFF] ^ (state[:going] >> 8)
        at += 1
    state = ~state
    for i in range(going):
        state[i] = zlib.crc32(data[start[i] + at:start[i] + length[i]], int(state[i]))
    out = np.empty_like(state)
    out[order] = state
    return out


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each piece of the input with their counts, one code point less where the checksum says so."""
    for batch in pieces(batches):
        data, at = text_bytes(batch.column("text"))
        # The two bytes of À to ÿ are 0xC3 and any continuation byte.
        inside = _LETTER[data] | (data == 0xC3)
        inside[1:] |= data[:-1] == 0xC3
        edge = np.zeros(len(data) + 1, bool)
        edge[at] = True
        start = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])[:len(data)]))
        end = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False)[:len(data)])) + 1
        if not len(start):
            continue
        data = _LOWER[data]
        of = np.searchsorted(at, start, "right") - 1
        ids = batch.column("doc_id").to_pylist()
        named = np.array([i is not None for i in ids])
        prefix = np.array([zlib.crc32(f"{i}:".encode()) for i in ids], np.uint32)
        noisy = named[of] & (checksums(prefix[of], data, start, end - start) % NOISE == 0)
        size = end - start
        bounds = np.concatenate([[0], np.cumsum(size[~noisy])])
        used = np.repeat(~noisy, size)
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data[inside][used]))
        changed = []
        for i in np.flatnonzero(noisy).tolist():
            word = data[start[i]:end[i]].tobytes()
            checksum, word = zlib.crc32(word, int(prefix[of[i]])), word.decode()
            cut = checksum % len(word)
            changed.append(word[:cut] + word[cut + 1:])
        counts = pa.chunked_array([words, pa.array(changed, pa.large_string())]).value_counts()
        word, n = pa.concat_arrays(counts.chunks if isinstance(counts, pa.ChunkedArray) else [counts]).flatten()
        yield pa.record_batch([word.cast(pa.string()), n], ["word", "n"])


def vocabulary(docs: DataFrame) -> DataFrame:
    """Words of at least LEAST_LENGTH code points with LEAST_COUNT occurrences: ``word``, ``n``."""
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _word_counts, "word string, n long")
    return (counted.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


class Letters:
    """Words as one row of Latin-1 bytes, with the hash of each and of its edits.

    A hash is a sum over the letters, weighted by place, so that an edit's
    hash follows from the word's without writing the edit down.
    """

    def __init__(self, words: list[str]):
        self.data = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.length = np.array([len(w) for w in words], np.int64)
        start = np.cumsum(self.length) - self.length
        self.word = np.repeat(np.arange(len(words)), self.length)
        self.place = np.arange(len(self.data)) - start[self.word]
        self._weight = np.full(int(self.length.max(initial=0)) + 1, _BASE, np.uint64)
        self._weight[0] = 1
        self._weight = np.multiply.accumulate(self._weight)
        self._term = _CODE[self.data] * self._weight[self.place]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self._term)])
        self._sum = total[start + self.length] - total[start]
        self._after = total[start + self.length][self.word] - total[1:]

    def hashes(self) -> np.ndarray:
        return mix(self._sum)

    def shorter(self) -> tuple[np.ndarray, np.ndarray]:
        """Words, by number, and hashes of them without one letter; equal results come once."""
        last = np.ones(len(self.data), bool)
        last[:-1] = (self.data[:-1] != self.data[1:]) | (self.word[:-1] != self.word[1:])
        inverse = np.uint64(pow(_BASE, -1, 2**64))
        rest = self._sum[self.word] - self._term - self._after + self._after * inverse
        return self.word[last], mix(rest[last])

    def replaced(self, letter: int) -> tuple[np.ndarray, np.ndarray]:
        """Words and hashes of them with a later letter of the alphabet replaced by this one."""
        at = np.flatnonzero(self.data > letter)
        word = self.word[at]
        return word, mix(self._sum[word] + (_CODE[letter] - _CODE[self.data[at]]) * self._weight[self.place[at]])


class Filters:
    """Where words stand in the Bloom filters, one for each length, that lie side by side."""

    def __init__(self, counts: dict[int, int]):
        self.first = np.zeros(LONGEST_SHARD + 2, np.int64)
        sizes = [1 + counts.get(i, 0) // WORDS_A_BLOCK if i in counts else 0 for i in range(LONGEST_SHARD + 1)]
        self.first[1:] = np.cumsum(sizes)
        self.blocks = int(self.first[-1])

    def spot(self, length: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block number and bits of each hash; -1 where no word has that length."""
        shard = np.minimum(length, LONGEST_SHARD)
        size = self.first[shard + 1] - self.first[shard]
        block = self.first[shard] + (hashes >> np.uint64(24)).astype(np.int64) % np.maximum(size, 1)
        bits = np.zeros(len(hashes), np.uint64)
        for i in range(WORD_BITS):
            bits |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
        return np.where(size > 0, block, -1), bits


def _in_parts(batch: pa.RecordBatch) -> Iterator[list[str]]:
    """The batch's words in lists of at most EDITED code points, or one word."""
    words, size = [], 0
    for word in batch.column("word").to_pylist():
        if words and size + len(word) > EDITED:
            yield words
            words, size = [], 0
        words.append(word)
        size += len(word)
    if words:
        yield words


def _keyed(filters: Filters):
    """Adds each word's hash and its place in the filters."""
    def run(batches):
        for batch in batches:
            at = 0
            for words in _in_parts(batch):
                letters = Letters(words)
                key = letters.hashes()
                block, bits = filters.spot(letters.length, key)
                n = batch.column("n").slice(at, len(words))
                at += len(words)
                yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(words), n,
                                       pa.array(block), pa.array(bits.view(np.int64))],
                                      ["key", "word", "n", "block", "bits"])
    return run


def _chunk(table: pa.Table) -> pa.Table:
    """One stretch of the filters as bytes."""
    block = table["block"].to_numpy()
    chunk = int(block[0]) // CHUNK_BLOCKS
    out = np.zeros(CHUNK_BLOCKS, np.uint64)
    np.bitwise_or.at(out, block - chunk * CHUNK_BLOCKS, table["bits"].to_numpy().view(np.uint64))
    return pa.table({"chunk": [chunk], "data": [out.tobytes()]})


def _probed(filters: Filters, held, first: int):
    """Hits of all edits in the part of the filters from block ``first`` on: ``key``, ``near_key``."""
    def run(batches):
        blocks = np.frombuffer(held.value, np.uint64)

        def hits(letters, keys, longer, word, edit):
            block, bits = filters.spot(letters.length[word] - longer, edit)
            inside = np.flatnonzero((block >= first) & (block < first + len(blocks)))
            bits = bits[inside]
            found = inside[blocks[block[inside] - first] & bits == bits]
            return pa.record_batch([pa.array(keys[word[found]].view(np.int64)), pa.array(edit[found].view(np.int64))],
                                   ["key", "near_key"])

        for batch in batches:
            for words in _in_parts(batch):
                letters = Letters(words)
                keys = letters.hashes()
                yield hits(letters, keys, 1, *letters.shorter())
                for letter in ALPHABET[:-1]:
                    yield hits(letters, keys, 0, *letters.replaced(letter))
    return run


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n; each word once) that one edit turns into each other.

    Returns ``word``, ``n``, ``near`` and ``near_n``, every pair in both
    directions. An insertion is found from the longer word and a replacement
    from the one with the later letter, so each pair comes up once.

    The filters grow with the vocabulary, so they are broadcast in parts of
    PASS_BLOCKS blocks, one pass over the vocabulary for each.
    """
    context = words.sparkSession.sparkContext
    shard = F.least(F.length("word"), F.lit(LONGEST_SHARD))
    filters = Filters({r.shard: r["count"] for r in words.groupBy(shard.alias("shard")).count().collect()})
    keyed = written(words.mapInArrow(_keyed(filters), "key long, word string, n long, block long, bits long"), "words")
    found = None
    for first in range(0, filters.blocks, PASS_BLOCKS):
        size = min(PASS_BLOCKS, filters.blocks - first)
        part = keyed.where(F.col("block").between(first, first + size - 1)).select("block", "bits")
        chunks = (part.groupBy(F.floor(F.col("block") / CHUNK_BLOCKS).alias("chunk"))
                  .applyInArrow(_chunk, "chunk long, data binary").collect())
        flat = np.zeros(-(-size // CHUNK_BLOCKS) * CHUNK_BLOCKS, np.uint64)
        for chunk, data in chunks:
            at = chunk * CHUNK_BLOCKS - first
            flat[at:at + CHUNK_BLOCKS] = np.frombuffer(data, np.uint64)
        held = context.broadcast(flat[:size].tobytes())
        hits = written(keyed.select("word").mapInArrow(_probed(filters, held, first), "key long, near_key long"), "hits")
        held.destroy()
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    side = keyed.select("key", "word", "n")
    pairs = (found.join(side.toDF("near_key", "near", "near_n"), "near_key").join(side, "key")
             .where(F.levenshtein("word", "near", 1) == 1))
    one = F.struct("word", "n", "near", "near_n")
    other = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                     F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(one, other)))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each word to the last one: ``word``, ``root``.

    Every step doubles the distance covered, and a form is at least twice as
    frequent as its word, so a few steps reach the end of any chain.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(dealt(roots).join(further, "root", "left"), "roots")
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Group the words of ``docs`` (doc_id, text) with their more frequent spellings.

    Words are runs of the letters A to Z, a to z and U+00C0 to U+00FF, with
    only A to Z lower-cased. One run in NOISE loses a code point, chosen by
    the CRC-32 of ``<doc_id>:<run>``, which plants known misspellings. Words of
    LEAST_LENGTH code points and LEAST_COUNT occurrences count.

    Returns for each word: ``n`` (occurrences), ``n_near`` (words that differ
    by one inserted, deleted or replaced code point), ``form`` (the most
    frequent near word, the first by code points among equals, if it is at
    least twice as frequent), ``form_n``, and ``root`` (the last word when
    following the forms, the word itself without one).

    A null text has no words. In rows without a doc_id no run is changed.
    Repeated rows count each time; other columns are ignored.
    """
    words = written(vocabulary(docs), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("near").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= 2 * F.col("n")
    joined = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.word")).alias("form"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), "variants")
    roots = _roots(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
