"""Packing tokenised documents into training sequences of fixed length.

Documents are tokenised whole, ended by a separator, and cut only if they are
longer than a sequence. The pieces are dealt into groups of bounded size, and
each group is packed by bin completion: take the largest piece left, enumerate the
undominated ways to fill the sequence around it, and branch, pruning by the waste
that any solution must have. A best-fit solution is the incumbent from the start,
and most groups end there, since it already meets the lower bound.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.groups import map_groups
from blotter.llm.tables import read_table
from blotter.operators.lineage import materialize

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
GROUP_PIECES = 20_000
SEARCH_STEPS = 20_000
CACHED_CHUNKS = 200_000
#: How the tokenizer splits text before merging: contractions, then runs of letters, digits, other signs and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space followed by a space. In texts without it, no split crosses a space.
_SPACE_AFTER_SPACE = [chr(c) + " " for c in (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


class TokenBytes(dict):
    """Token ids of texts as little-endian 32-bit bytes, by a byte-level BPE vocabulary.

    Looking up a chunk without spaces gives the ids of that chunk after one space.
    A text whose spaces all follow other signs is the sum of its chunks, so
    repeated chunks cost one lookup; other texts are encoded whole.
    """

    def __init__(self, tokenizer: str, ranks: bytes):
        super().__init__()
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.plain = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
        self.tokenizer = tokenizer
        self.special = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]

    @cached_property
    def full(self):
        """The whole tokenizer, which few texts need; it takes more memory than the ranks."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.tokenizer)

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self.plain(" " + chunk), "<u4").tobytes()
        if len(chunk) < 64:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if any(s in text for s in _SPACE_AFTER_SPACE):
            return np.array(self.plain(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        return np.array(self.plain(first), "<u4").tobytes() + b"".join(map(self.__getitem__, rest))


def cut_pieces(documents: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for every piece of every tokenised document.

    A document that fits is one piece. Of a longer one, all pieces but the first are
    full. NULL and empty texts are the separator alone. The vocabulary is read on
    the driver, from ``byte_bpe_50k.json`` and its rank file, and sent to the tasks.
    """
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    vocabulary = documents.sparkSession.sparkContext.broadcast((tokenizer, ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenBytes(*vocabulary.value)
        end = np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for i, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    size = (total - start) % length or length
                    rows.append((i, piece, start, size, zlib.crc32(ids[4 * start : 4 * (start + size)])))
                    start, piece = start + size, piece + 1
            table = np.array(rows, np.int64).reshape(-1, 5)
            columns = [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)), *(pa.array(table[:, k]) for k in (2, 3, 4))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each size goes to the fullest bin that still has room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, k = room.pop(at)
            bins[k].append(size)
        else:
            left, k = capacity, len(bins)
            bins.append([size])
        if left > size:
            insort(room, (left - size, k))
    return bins


def fillings(sizes: list[int], room: int, most: int = 50) -> list[tuple[int, ...]]:
    """Ways to fill ``room`` with some of ``sizes`` (ascending), fullest first, dominated ones left out.

    A filling is dominated if one more size fits, or if a larger size that is still
    free could replace one of its members.
    """
    found: set[tuple[int, ...]] = set()

    def extend(chosen: tuple[int, ...], end: int, left: int) -> None:
        if len(found) >= most:
            return
        k = bisect_right(sizes, left, 0, end) - 1
        if k < 0:
            rest = list(sizes)
            for c in chosen:
                rest.pop(bisect_left(rest, c))
            replaced = any((at := bisect_right(rest, c)) < len(rest) and rest[at] <= c + left for c in chosen)
            if not replaced and not (rest and rest[0] <= left):
                found.add(chosen)
            return
        tried = 0
        while k >= 0 and tried < 4:
            extend((*chosen, sizes[k]), k, left - sizes[k])
            k = bisect_left(sizes, sizes[k]) - 1
            tried += 1

    extend((), len(sizes), room)
    return sorted(found, key=lambda c: (-sum(c), len(c)))


def complete_bins(sizes: list[int], capacity: int, steps: int = SEARCH_STEPS) -> list[list[int]]:
    """Pack ``sizes`` into few bins by branch and bound over bin completions.

    The search ends when a solution meets the lower bound or after ``steps``
    branches; the best solution so far is then returned, never worse than best fit.
    """
    best = best_fit(sizes, capacity)
    bound = -(-sum(sizes) // capacity)
    left = [steps]

    def search(free: list[int], done: list[list[int]]) -> None:
        nonlocal best
        if not free:
            if len(done) < len(best):
                best = done
            return
        if left[0] <= 0 or len(best) == bound or len(done) - (-sum(free) // capacity) >= len(best):
            return
        rest = best_fit(free, capacity)
        if len(done) + len(rest) < len(best):
            best = done + rest
        largest, others = free[-1], free[:-1]
        for chosen in fillings(others, capacity - largest) or [()]:
            left[0] -= 1
            remaining = list(others)
            for c in chosen:
                remaining.pop(bisect_left(remaining, c))
            search(remaining, [*done, [largest, *chosen]])
            if left[0] <= 0 or len(best) == bound:
                return

    # Fix most bins by the best-fit order and search the last ones, where the waste is.
    if len(best) > bound:
        fullest = sorted(best, key=sum, reverse=True)
        settled, open_bins = fullest[:-40], fullest[-40:]
        free = sorted(x for b in open_bins for x in b)
        best, bound = open_bins, -(-sum(free) // capacity)
        search(free, [])
        best = settled + best
    return best


def _pack_group(capacity: int):
    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        length = group.column("length").to_numpy()
        order = np.lexsort((group.column("piece").to_numpy(), group.column("doc_id").fill_null(-1).to_numpy(), length))
        by_size = {int(size): order[a:b].tolist() for size, a, b in zip(*_runs(length[order]))}
        bins = complete_bins(length.tolist(), capacity)
        number, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        base = group.column("part")[0].as_py() * (GROUP_PIECES * 1000)
        for k, sizes in enumerate(bins):
            at = 0
            for size in sizes:
                i = by_size[size].pop()
                number[i], offset[i] = base + k, at
                at += size
        columns = [group.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
        yield from pa.table([*columns, pa.array(number), pa.array(offset)], names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]).to_batches()

    return run


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[starts], starts, np.append(starts[1:], len(values))


def pack_documents(documents: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place all documents in sequences of at most ``length`` tokens.

    ``documents`` has ``doc_id`` (an integer) and ``text``. Returns one row per piece:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Rows are dealt
    into groups by a hash of their content, so the same rows give the same packing.
    """
    pieces = materialize(cut_pieces(documents, tokenizer_dir, length))
    parts = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_groups(dealt, ["part"], _pack_group(length), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with the tokenizer in the folder ``TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
