"""Removal of long byte strings that occur more than once in a corpus, with suffix arrays.

A string of ``length`` bytes is removed wherever it starts if it also starts anywhere
else. Documents are cut into overlapping segments at anchors chosen by content alone,
so equal strings always land in segments with the same anchor, and each string start
belongs to exactly one segment. Segments with an anchor of their own can't hold a
repeat and go no further, and equal segments are merged before they are shuffled.

What is left is dealt into shards of bounded size by anchor. Each shard gets a
suffix array by Larsson-Sadakane refinement, and Kasai's algorithm gives the common
prefixes of neighbouring suffixes. An anchor with too many different segments for
one shard is split over several; these shards are merged by binary search in each
other's sorted strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.groups import FILTER_BITS, SlotFilter, map_groups, slot_filter
from blotter.llm.tables import read_table
from blotter.llm.textbytes import _BYTE_VALUES, _power_tables, mix64, utf8_slices
from blotter.operators.lineage import materialize

SPAN_BYTES = 400
ANCHOR_BYTES = 32
SHARD_SEGMENTS = 2000
_PLACE_BITS = np.uint64(31)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def content_hashes(data: np.ndarray):
    """A function that gives the hashes of the strings ``data[a:b]`` for arrays ``a`` and ``b``."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return lambda a, b: mix64((sums[b] - sums[a]) * down[a])


def segments(data: np.ndarray, offsets: np.ndarray, length: int):
    """Cut texts into segments: text number, begin, end, key and digest of each, as arrays.

    The anchor of a string is its substring of ``ANCHOR_BYTES`` with the smallest hash, the leftmost
    on a tie. A segment covers the neighbouring strings with the same anchor; its key is the anchor's hash.
    """
    sizes = np.diff(offsets)
    starts = np.maximum(sizes - length + 1, 0)
    n = int(starts.sum())
    if not n:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = content_hashes(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    grams = hashes(at, at + ANCHOR_BYTES)
    placed = grams >> _PLACE_BITS << _PLACE_BITS | at.astype(np.uint64)
    # Sliding minimum: the best of the rest of one block and of the beginning of the next.
    width = length - ANCHOR_BYTES + 1
    padded = np.full(-(-len(placed) // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(placed)] = placed
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    text = np.repeat(np.arange(len(sizes)), starts)
    begin = np.arange(n) - np.repeat(np.cumsum(starts) - starts, starts) + offsets[text]
    anchor = (np.minimum(behind[begin], ahead[begin + width - 1]) & np.uint64((1 << 31) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(first[1:], n) - 1
    a, b, place = begin[first], begin[last] + length, anchor[first]
    digest = mix64(hashes(a, b) + (place - a).astype(np.uint64) * _ODD)
    return text[first], a, b, grams[place], digest


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Suffixes of several texts in a row, sorted, by Larsson-Sadakane refinement.

    ``ends[i]`` is where the text of byte ``i`` ends; every end sorts as a sign of its own.
    Suffixes are sorted by 8 bytes first. Each round then sorts the groups that are still
    equal by the rank of what follows, which doubles the number of bytes compared.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    at, head = np.arange(n), np.zeros(n, np.uint64)
    for k in range(8):
        head = head << np.uint64(8) | np.where(at + k < ends, padded[k : k + n], 0).astype(np.uint64)
    order = np.argsort(head, kind="stable")
    group = np.concatenate([[True], head[order][1:] != head[order][:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(group, at, 0)) + n + 1
    active, done = np.flatnonzero(~(group & np.append(group[1:], True))), 8
    while len(active):
        suffix = order[active]
        follows = suffix + done
        # What begins beyond the end of a text ranks by the text, below all suffixes.
        following = np.where(follows < ends[suffix], rank[np.minimum(follows, n - 1)], ends[suffix])
        both = rank[suffix] * (2 * n + 2) + following
        new = np.argsort(both, kind="stable")
        suffix, both = suffix[new], both[new]
        order[active] = suffix
        group = np.concatenate([[True], both[1:] != both[:-1]])
        rank[suffix] = np.maximum.accumulate(np.where(group, active, 0)) + n + 1
        active, done = active[~(group & np.append(group[1:], True))], 2 * done
    return order


def common_prefixes(text: np.ndarray, ends: np.ndarray, order: np.ndarray, begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every suffix in ``order``, the one before it and the length of their common prefix.

    Kasai's algorithm, run for all segments side by side: the next suffix in a text shares at
    least all but one byte of what the last one shared. ``begin`` and ``count`` give each
    segment's first suffix and number of suffixes; ``order`` holds these suffixes only.
    """
    before = np.full(len(text) + 1, -1)
    before[order[1:]] = order[:-1]
    listed = np.zeros(len(text) + 1, bool)
    listed[order] = True
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    word = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view("<u8").ravel()
    shared = np.zeros(len(text) + 1, np.int64)
    by_count = np.argsort(-count, kind="stable")
    begin, count = begin[by_count], count[by_count]
    length = np.zeros(len(begin), np.int64)
    for step in range(int(count[0]) if len(count) else 0):
        live = int(np.searchsorted(-count, -step))
        i = begin[:live] + step
        j = before[i]
        length = np.maximum(length[:live] - 1, 0)
        going = np.flatnonzero(j >= 0)
        length[j < 0] = 0
        while len(going):
            a, b = i[going] + length[going], j[going] + length[going]
            differ = word[a] ^ word[b]
            low = differ & (~differ + np.uint64(1))
            length[going] += np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) >> 3)
            most = np.minimum(ends[i[going]] - i[going], ends[j[going]] - j[going])
            full = length[going] >= most
            length[going] = np.minimum(length[going], most)
            going = going[(differ == 0) & ~full]
        shared[i] = length
        # Without a successor in the order, the partner's next suffix promises nothing.
        length[(j >= 0) & ~listed[j + 1]] = 0
    return before, shared


def _runs(group: pa.Table, owner: np.ndarray, place: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Byte ranges covered by the strings that start at ``place`` in their segments, one per run of starts."""
    order = np.lexsort((place, owner))
    owner, place = owner[order], place[order]
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (place[1:] > place[:-1] + 1)])) if len(owner) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(owner))[: len(first)] - 1
    row, begin = group.column("row").to_numpy()[owner[first]], group.column("begin").to_numpy()[owner[first]]
    return {"row": row, "begin": begin + place[first], "end": begin + place[last] + length}


def _search_shard(length: int):
    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        """Repeated ranges of one shard, and the sorted strings of anchors that other shards hold too."""
        group = group.combine_chunks()
        blobs = group.column("bytes").combine_chunks().cast(pa.large_binary())
        _, where, data = blobs.buffers()
        offsets = np.frombuffer(where, np.int64)[blobs.offset : blobs.offset + len(blobs) + 1]
        text = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        begin, count = offsets[:-1], np.diff(offsets) - length + 1
        owner = np.repeat(np.arange(len(begin)), np.diff(offsets))
        ends = offsets[1:][owner]
        order = suffix_order(text, ends)
        order = order[order - begin[owner[order]] < count[owner[order]]]
        before, shared = common_prefixes(text, ends, order, begin, count)
        repeated = np.zeros(len(text), bool)
        hit = np.flatnonzero(shared[: len(text)] >= length)
        repeated[hit] = repeated[before[hit]] = True
        # Segments that occur more than once are repeated throughout and need no ranges.
        once = group.column("copies").to_numpy() == 1
        found = np.flatnonzero(repeated)
        found = found[once[owner[found]]]
        out = _runs(group, owner[found], found - begin[owner[found]], length)
        if len(out["row"]):
            yield pa.RecordBatch.from_pydict({**out, "key": pa.nulls(len(out["row"]), pa.int64()), "fold": pa.nulls(len(out["row"]), pa.int64()), "strings": pa.nulls(len(out["row"]), pa.binary())})
        parts, keys = group.column("parts").to_numpy(), group.column("key").to_numpy()
        for key in np.unique(keys[parts > 1]):
            # One string of each group of equal ones stands for it in the merge.
            heads = order[(shared[order] < length) & (keys[owner[order]] == key)]
            prints, folds = content_hashes(text)(heads, heads + length), np.uint64(parts[keys == key][0])
            table = np.empty(len(heads), _STRING)
            table["print"], table["row"] = prints, group.column("row").to_numpy()[owner[heads]]
            table["begin"] = np.where(once[owner[heads]] & ~repeated[heads], group.column("begin").to_numpy()[owner[heads]] + heads - begin[owner[heads]], -1)
            for fold in range(int(folds)):
                part = np.sort(table[prints % folds == fold], order="print")
                yield pa.RecordBatch.from_pydict({"row": pa.nulls(1, pa.int64()), "begin": pa.nulls(1, pa.int64()), "end": pa.nulls(1, pa.int64()), "key": [int(key)], "fold": [fold], "strings": [part.tobytes()]})

    return run


_STRING = np.dtype([("print", "u8"), ("row", "i8"), ("begin", "i8")])


def _merge_shards(length: int):
    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        """Strings that one shard holds and a binary search finds in another."""
        shards = [np.frombuffer(x.as_py(), _STRING) for x in group.column("strings")]
        for k, own in enumerate(shards):
            seen = np.zeros(len(own), bool)
            for other in shards[:k] + shards[k + 1 :]:
                if len(other):
                    at = np.minimum(np.searchsorted(other["print"], own["print"]), len(other) - 1)
                    seen |= other["print"][at] == own["print"]
            found = np.sort(own[seen & (own["begin"] >= 0)], order=["row", "begin"])
            if len(found):
                row, begin = found["row"], found["begin"]
                first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (begin[1:] > begin[:-1] + 1)]))
                last = np.append(first[1:], len(row)) - 1
                yield pa.RecordBatch.from_pydict({"row": row[first], "begin": begin[first], "end": begin[last] + length})

    return run


def _cut(length: int, wanted: SlotFilter | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments of a batch of texts; with ``wanted``, only those in the filter, with their bytes."""
        for batch in batches:
            rows = batch.column(1).to_numpy()
            for first, _, data, offsets in utf8_slices(batch.column(0)):
                text, a, b, key, digest = segments(data, offsets, length)
                row = rows[first + text]
                columns = {"row": row, "begin": a - offsets[text], "end": b - offsets[text], "key": key.view(np.int64), "digest": digest.view(np.int64)}
                columns["slot"] = ((digest ^ mix64(row.view(np.uint64) + (a - offsets[text]).astype(np.uint64))) & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                if wanted is not None:
                    pick = np.flatnonzero(wanted[columns["slot"]])
                    columns = {k: columns[k][pick] for k in ("row", "begin", "key", "digest")}
                    columns["bytes"] = pa.array([data[i:j].tobytes() for i, j in zip(a[pick], b[pick])], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return run


def repeated_ranges(texts: DataFrame, length: int = SPAN_BYTES) -> DataFrame:
    """``row, begin, end``: byte ranges covered by strings of ``length`` bytes that start at another place too.

    ``texts`` has ``text`` and ``row``, a number that tells rows apart. Ranges of a row may overlap.
    """
    texts = texts.select("text", "row").filter(F.octet_length("text") >= length)
    cut = materialize(texts.mapInArrow(_cut(length), "row long, begin long, end long, key long, digest long, slot long"))
    distinct = cut.groupBy("key", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "begin", "slot")).alias("first"))
    keys = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("all"))
    distinct = materialize(distinct.join(keys.filter("all > 1"), "key"))

    whole = cut.join(distinct.filter("copies > 1").select("key", "digest"), ["key", "digest"]).select("row", "begin", "end")
    open_ones = distinct.filter("texts > 1").select("key", "digest", "copies", "texts", "first.*")
    shards = max(1, -(-open_ones.count() // SHARD_SEGMENTS))
    wanted = slot_filter(open_ones, "slot")
    parts = F.ceil(F.col("texts") / SHARD_SEGMENTS).cast("long")
    dealt = (
        texts.mapInArrow(_cut(length, wanted), "row long, begin long, key long, digest long, bytes binary")
        .join(open_ones.drop("slot"), ["row", "begin", "key", "digest"])
        .withColumn("parts", parts)
        .withColumn("shard", F.pmod(F.xxhash64("key", F.pmod("digest", "parts")), F.lit(shards)))
        .drop("digest", "texts")
    )
    found = materialize(map_groups(dealt, ["shard"], _search_shard(length), "row long, begin long, end long, key long, fold long, strings binary"))
    merged = map_groups(found.filter("key is not null").select("key", "fold", "strings"), ["key", "fold"], _merge_shards(length), "row long, begin long, end long")
    return whole.unionByName(found.filter("key is null").select("row", "begin", "end")).unionByName(merged)


def remove_repeats(documents: DataFrame, length: int = SPAN_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that occurs more than once.

    Texts are compared as UTF-8 and strings never span two documents. Adds ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes joined;
    they replace columns of these names.
    NULL counts as empty. Repeated rows are copies of one another and are removed
    whole, if they are long enough.
    """
    documents = documents.drop("n_bytes", "n_removed", "n_spans", "kept")
    names = documents.columns
    row = F.xxhash64("doc_id", "text")
    # Copies of a row find the same ranges under its number.
    ranges = repeated_ranges(documents.select("text", row.alias("row")), length)
    ranges = ranges.groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("_ranges")).withColumnRenamed("row", "_row")
    at = names.index("text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int, bytes]] = []
            lists = batch.column(len(names))
            for i, text in enumerate(batch.column(at).cast(pa.binary())):
                text = text.as_py() or b""
                if not lists[i].is_valid:
                    out.append((len(text), 0, 0, text))
                    continue
                inner = lists[i].values
                a, b = inner.field("begin").to_numpy(), inner.field("end").to_numpy()
                order = np.argsort(a, kind="stable")
                a, b = a[order], np.maximum.accumulate(b[order])
                first = np.flatnonzero(np.concatenate([[True], a[1:] > b[:-1]]))
                a, b = a[first], b[np.append(first[1:], len(b)) - 1]
                kept = b"".join(text[x:y] for x, y in zip([0, *b.tolist()], [*a.tolist(), len(text)]))
                out.append((len(text), len(text) - len(kept), len(a), kept))
            columns = [pa.array([x[k] for x in out], pa.int64()) for k in range(3)] + [pa.array([x[3] for x in out], pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], *columns], names=[*names, "n_bytes", "n_removed", "n_spans", "kept"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema) + ", n_bytes long, n_removed long, n_spans long, kept binary"
    joined = documents.withColumn("_own", row).join(ranges, F.col("_own") == F.col("_row"), "left").select(*[documents[c] for c in names], "_ranges")
    return joined.mapInArrow(remove, schema)


def repeated_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many of them repeat elsewhere in strings of 400, and the SHA-256 of the rest."""
    cleaned = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
