"""Count the tokens of whole texts without producing them.

Byte-pair merging starts from a text's characters and joins two neighbours at
a time, so a text has as many tokens as characters, less one for each merge.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.words import pieces, text_bytes

#: Stands for a blank in the vocabulary.
BLANK = "▁"
#: Part counts that a task keeps at hand, and the longest part among them.
KNOWN_PARTS, KNOWN_BYTES = 1 << 20, 64


def piece_ranks(path: str) -> dict[str, float]:
    """Rank of each text that a merge may make, lowest first, from a sentencepiece model.

    The model must be of the byte-pair kind, fall back to bytes for unknown
    characters, leave texts as they are and put a blank before each.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i).replace(BLANK, " "): -model.get_score(i) for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


def merged_count(text: str, ranks: dict[str, float]) -> int:
    """Tokens of ``text``: its first symbols less the merges.

    The lowest-rank pair merges first, the leftmost one of equal rank. A
    character that the vocabulary lacks is a token for each of its bytes.
    """
    part = list(text)
    count = sum(1 if c in ranks else len(c.encode(errors="replace")) for c in part)
    after = list(range(1, len(part) + 1))
    before = list(range(-1, len(part) - 1))
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(map(str.__add__, part, part[1:])) if pair in ranks]
    heapify(heap)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if not part[i] or j == len(part) or part[i] + part[j] != pair:
            continue  # one of the two has merged with another since
        part[i], part[j] = pair, ""
        count -= 1
        after[i] = j = after[j]
        if j < len(part):
            before[j] = i
            if (pair := part[i] + part[j]) in ranks:
                heappush(heap, (ranks[pair], i, pair))
        h = before[i]
        if h >= 0 and (pair := part[h] + part[i]) in ranks:
            heappush(heap, (ranks[pair], h, pair))
    return count


def joinable_bytes(ranks: dict[str, float]) -> np.ndarray:
    """Which two bytes, as ``first * 256 + second``, stand side by side in some piece.

    Elsewhere no merge can cross, so a text may be cut there. A byte inside a
    character always counts as joined to the one before it.
    """
    joined = np.zeros((256, 256), bool)
    joined[:, 0x80:0xC0] = True
    for piece in ranks:
        data = np.frombuffer(piece.encode(), np.uint8)
        joined[data[:-1], data[1:]] = True
    return joined.ravel()


def _counted(ranks: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined, known = joinable_bytes(ranks), {}

        def count(part: bytes) -> int:
            found = known.get(part)
            if found is None:
                found = merged_count(part.decode(errors="replace"), ranks)
                if len(part) <= KNOWN_BYTES:
                    known[part] = found
            return found

        for batch in pieces(batches):
            text = batch.column("text").fill_null("")
            size = pc.binary_length(text)
            text = pc.replace_substring(text, BLANK, " ")
            text = pc.if_else(pc.equal(size, 0), text, pc.binary_join_element_wise(" ", text, ""))
            data, at = text_bytes(text)
            cut = np.ones(len(data) + 1, bool)
            cut[1:-1] = ~joined[data[:-1].astype(np.int64) << 8 | data[1:]]
            cut[at] = True
            bounds = np.flatnonzero(cut)
            if len(data) == 0:
                tokens = np.zeros(len(at) - 1, np.int64)
            else:
                parts = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
                coded = parts.dictionary_encode()
                each = np.array([count(p) for p in coded.dictionary.to_pylist()], np.int64)
                total = np.concatenate([[0], np.cumsum(each[coded.indices.to_numpy()])])
                tokens = np.diff(total[np.searchsorted(bounds, at)])
            if len(known) > KNOWN_PARTS:
                known.clear()
            yield pa.record_batch([batch.column("doc_id"), size.cast(pa.int64()), pa.array(tokens)],
                                  ["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Length of every document in UTF-8 bytes and in tokens of a sentencepiece model.

    Returns doc_id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens), a row for each row of ``docs``, repeated rows and rows
    without a doc_id included.  A null or empty text has no tokens; names of
    special tokens inside a text are ordinary text.  Other columns are ignored.

    Texts stay in their input splits. A task merges each distinct part between
    two places that no merge can cross once, and a text of any length whole.
    """
    ranks = piece_ranks(model_path)
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _counted(ranks), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
