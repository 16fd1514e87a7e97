"""Removal of passages that repeat across documents, by a hash-compared suffix sort.

Every string of 100 bytes holds an anchor: of the 32-byte pieces in it, the one
with the lowest hash, the first if several have it. Equal strings have the same
anchor at the same place. So only the surroundings of anchors that occur more
than once are compared, and equal strings always meet.

The surroundings of one anchor are sorted as suffixes that start at the anchor,
and once more as suffixes that run backwards from it. Prefixes have polynomial
hashes, a binary search over them finds how far two suffixes agree, and a
mergesort needs no other comparison. The bytes of neighbours then confirm the
order and the agreed lengths. Two strings around an anchor are equal when both
their suffixes agree far enough.

An anchor may stand in any number of documents. Beyond ``GROUP_ROWS`` places
they are dealt to several sorts; strings that stay first in their sort and occur
in another one as well meet again in the next round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmarket.llm.tables import read_table, saved
from gridmarket.llm.words import flat_text, mix, pieces, ranges

LENGTH = 100
ANCHOR_BYTES = 32
#: Anchor positions that a string of LENGTH bytes can have.
PLACES = LENGTH - ANCHOR_BYTES + 1
#: Places of one anchor that are sorted together, and places that a task gets at once.
GROUP_ROWS, SLOT_ROWS = 5000, 20_000
PIECE_BYTES = 1 << 19
_POSITION_BITS = np.uint64(31)


def _polynomial(seed: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Random values of the 256 bytes and one for padding, and the powers of a random odd base."""
    draw = np.random.default_rng(seed)
    base = draw.integers(1 << 62, 1 << 63, dtype=np.uint64) | np.uint64(1)
    return draw.integers(1, 1 << 63, 257, dtype=np.uint64), np.concatenate([[np.uint64(1)], np.full(length, base)]).cumprod(dtype=np.uint64)


_BYTES, _POWERS = _polynomial(41, 2 * PIECE_BYTES)
_INVERSE = np.concatenate([[np.uint64(1)], np.full(2 * PIECE_BYTES, pow(int(_POWERS[1]), -1, 1 << 64), np.uint64)]).cumprod(dtype=np.uint64)


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor position, code, and first and last start of the strings that share it, for one text."""
    found = []
    step = 2 * PIECE_BYTES - LENGTH
    for base in range(0, max(1, len(data) - LENGTH + 1), step):  # a stretch at a time, so that memory doesn't follow the text
        part = data[base:base + step + LENGTH - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * _POWERS[:len(part)], out=sums[1:])
        codes = mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * _INVERSE[:len(part) - ANCHOR_BYTES + 1])
        lowest = (codes >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(codes), dtype=np.uint64)
        width = 1
        while 2 * width <= PLACES:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        if width < PLACES:
            lowest = np.minimum(lowest[:len(lowest) - (PLACES - width)], lowest[PLACES - width:])
        at = (lowest & np.uint64((1 << 31) - 1)).astype(np.int64)
        cuts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1], [True]]))
        first = cuts[:-1]
        found.append((at[first] + base, codes[at[first]], first + base, cuts[1:] - 1 + base))
    return tuple(np.concatenate(x) for x in zip(*found))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts, so that each later move of them costs less."""
    for batch in pieces(batches, 1):
        data, offsets = flat_text(batch.column(1))
        raw = [data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([pa.compress(x, "zstd", asbytes=True) for x in raw], pa.binary()), pa.array(np.diff(offsets)),
             pa.array([hashlib.sha256(x).digest() for x in raw], pa.binary())], ["doc", "packed", "n_bytes", "digest"])


def _text(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True), np.uint8)


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's distinct anchor codes, and whether the row itself repeats them."""
    for batch in batches:
        for row, packed, size in zip(*(c.to_pylist() for c in batch.columns)):
            codes, times = np.unique(_anchors(_text(packed, size))[1].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), row)), pa.array(codes), pa.array(times)], ["row", "code", "times"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each wanted anchor: all strings of LENGTH bytes that share it."""
    for batch in batches:
        for node, packed, size, wanted in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2].to_pylist(), batch[3]):
            text = _text(packed, size)
            at, codes, first, last = _anchors(text)
            codes = codes.view(np.int64)
            some = np.flatnonzero(np.isin(codes, wanted.values.to_numpy()))
            for low in range(0, len(some), SLOT_ROWS):
                own = some[low:low + SLOT_ROWS]
                lengths = last[own] + LENGTH - first[own]
                around = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(np.concatenate([[0], lengths.cumsum()]).astype(np.int32)),
                                                                       pa.py_buffer(text[ranges(first[own], lengths)])])
                yield pa.RecordBatch.from_arrays([pa.array(codes[own]), pa.array(np.full(len(own), node)), pa.array(first[own]),
                                                  pa.array((at - first)[own].astype(np.int32)), around], ["code", "node", "first", "anchor", "around"])


def agreed(hashes: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes ``one`` and ``two`` have in common, by binary search over the hashes of their prefixes."""
    most = hashes.shape[1] - 1
    low = np.zeros(len(one), np.int64)
    step = 1 << most.bit_length() - 1
    while step:
        next_ = np.minimum(low + step, most)
        low = np.where(hashes[one, next_] == hashes[two, next_], next_, low)
        step >>= 1
    return low


def suffix_order(suffixes: np.ndarray, group: np.ndarray, seed: int = 43) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of ``suffixes`` within groups of neighbouring rows.

    Returns the order, and the number of bytes that each suffix shares with the
    one before it in that order (-1 at the start of a group). Shorter suffixes are
    padded with 256. If the bytes of two neighbours contradict their hashes,
    the sort is repeated with other hashes.
    """
    n, width = suffixes.shape
    values, powers = _polynomial(seed, width)
    hashes = np.zeros((n, width + 1), np.uint64)
    np.cumsum(values[suffixes] * powers[:width], axis=1, out=hashes[:, 1:])
    start = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if n else np.zeros(0, np.int64)
    sizes = np.diff(np.append(start, n))
    start, size, order = np.repeat(start, sizes), np.repeat(sizes, sizes), np.arange(n)
    run = 1
    while n and run < size.max():  # merge neighbouring runs: each suffix looks up its rank in the other run
        at = np.flatnonzero(size > run)
        place = at - start[at]
        other = (place // run) ^ 1
        from_, own = start[at] + other * run, order[at]
        low, high = np.zeros(len(at), np.int64), np.clip(size[at] - other * run, 0, run)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            rival = order[from_[open_] + middle]
            same = agreed(hashes, own[open_], rival)
            end = np.minimum(same, width - 1)
            mine, theirs = suffixes[own[open_], end].astype(int), suffixes[rival, end].astype(int)
            before = (theirs < mine) | ((theirs == mine) & (other[open_] % 2 == 0))
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        order[start[at] + place // (2 * run) * 2 * run + place % run + low] = own
        run *= 2
    same = agreed(hashes, order[1:], order[:-1]) if n else np.zeros(0, np.int64)
    one, two = suffixes[order[:-1]], suffixes[order[1:]]
    unlike = one != two
    true = np.where(unlike.any(1), unlike.argmax(1), width)
    end = np.minimum(true, width - 1)[:, None]
    inside = group[1:] == group[:-1]
    if (inside & ((same != true) | (np.take_along_axis(one, end, 1) > np.take_along_axis(two, end, 1))[:, 0])).any():
        return suffix_order(suffixes, group, seed + 1)
    return order, np.concatenate([[-1][:n], np.where(inside, same, -1)])


def _repeats(part: pa.Table) -> pa.Table:
    """Find the strings of a slot that also start earlier.

    Returns runs of neighbouring strings (``first`` to ``last`` start). Of groups that were dealt to several sorts, strings that
    stay first are returned one by one, with their bytes.
    """
    part = part.sort_by([("piece", "ascending"), ("node", "ascending"), ("first", "ascending")]).combine_chunks()
    piece, node, first, anchor, dealt = (part[c].to_numpy() for c in ("piece", "node", "first", "anchor", "dealt"))
    column = part["around"].chunk(0) if part["around"].num_chunks else pa.array([], pa.binary())
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.append(np.frombuffer(column.buffers()[2], np.uint8), np.uint8(0))
    size, n = np.diff(offsets), len(part)

    def bytes_from(at: np.ndarray, inside: np.ndarray) -> np.ndarray:
        return np.where(inside, data[np.where(inside, offsets[:-1, None] + at, 0)], np.uint16(256)).astype(np.uint16)

    ahead, back = anchor[:, None] + np.arange(LENGTH), anchor[:, None] - 1 - np.arange(PLACES - 1)
    forward, agree_forward = suffix_order(bytes_from(ahead, ahead < size[:, None]), piece)
    backward, agree_backward = suffix_order(bytes_from(back, back >= 0), piece)
    last_start = size - LENGTH  # strings start at 0 ... last_start of the surroundings
    repeated, stays = np.zeros((n, PLACES), bool), np.zeros((n, PLACES), bool)
    right, left = np.empty(n, np.int64), np.empty(n, np.int64)
    for before in range(PLACES):  # strings that start so many bytes before their anchor
        own = np.flatnonzero((before <= anchor) & (anchor - before <= last_start))
        if len(own):
            right[forward] = np.cumsum(agree_forward < LENGTH - before)
            left[backward] = np.cumsum(agree_backward < before)
            _, earliest = np.unique(right[own] * (n + 1) + left[own], return_index=True)
            new = np.zeros(len(own), bool)
            new[earliest] = True
            start = anchor[own] - before
            repeated[own, start], stays[own, start] = ~new, new & dealt[own]
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, from_ = np.nonzero(edges == 1)
    to = np.nonzero(edges == -1)[1] - 1
    open_row, open_from = np.nonzero(stays)
    texts = data[(offsets[open_row] + open_from)[:, None] + np.arange(LENGTH)]
    rows, starts = np.concatenate([row, open_row]), np.concatenate([from_, open_from])
    return pa.table({"node": node[rows], "first": first[rows] + starts, "last": first[rows] + np.concatenate([to, open_from]),
                     "anchor": (anchor[rows] - starts).astype(np.int32),
                     "around": pa.array([None] * len(row) + [t.tobytes() for t in texts], pa.binary())})


def _rounds(places: DataFrame) -> DataFrame:
    """All repeated strings around anchors (``code``, ``node``, ``first``, ``anchor``, ``around``), as runs of starts."""
    found = None
    while True:
        sizes = places.groupBy("code").agg(F.count("*").alias("n"))
        large = sizes.filter(F.col("n") > GROUP_ROWS)
        total = places.count()
        parts = F.coalesce(F.ceil(F.col("n") / GROUP_ROWS), F.lit(1))
        dealt = (places.join(large, "code", "left").withColumn("dealt", parts > 1)
                 .withColumn("piece", F.xxhash64("code", F.pmod(F.xxhash64("node", "first"), parts)))
                 .select(F.pmod("piece", F.lit(total // SLOT_ROWS + 1)).alias("slot"), "piece", "dealt", "node", "first", "anchor", "around"))
        result = saved(dealt.groupBy("slot").applyInArrow(_repeats, "node long, first long, last long, anchor int, around binary"), "passages")
        runs = result.filter("around is null").select("node", "first", "last")
        found = runs if found is None else found.union(runs)
        again = (result.filter("around is not null").withColumn("code", F.xxhash64("around"))
                 .withColumn("n", F.count("*").over(Window.partitionBy("code"))).filter("n > 1"))
        places = saved(again.select("code", "node", "first", "anchor", "around"), "open-passages")
        if places.isEmpty():
            return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the repeated bytes out of each text."""
    for batch in batches:
        kept, spans = [], []
        for packed, size, copy, runs in zip(*(batch.column(k).to_pylist() if k < 4 else batch.column(k) for k in (1, 2, 3, 4))):
            text = _text(packed, size)
            starts = ends = np.zeros(0, np.int64)
            if copy:
                starts, ends = np.array([0]), np.array([size])
            elif runs.is_valid:
                first, last = (runs.values.field(k).to_numpy() for k in (0, 1))
                edge = np.zeros(size + 1, np.int32)
                np.add.at(edge, first, 1)
                np.add.at(edge, last + LENGTH, -1)
                gone = np.pad(edge[:-1].cumsum() > 0, 1)
                starts, ends = np.flatnonzero(gone[1:] & ~gone[:-1]), np.flatnonzero(gone[:-1] & ~gone[1:])
                text = text[~gone[1:-1]]
            kept.append(b"" if copy else text.tobytes())
            spans.append([{"start": a, "stop": b} for a, b in zip(starts.tolist(), ends.tolist())])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                                          pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take every byte out of the texts that lies in a string of 100 bytes which also starts earlier.

    Earlier means in a row with a smaller id, or further left in the same text;
    a null id comes first, and rows that repeat an id have some fixed order.
    Strings are judged on the texts as given and never cross rows. Returns one row
    per row of ``docs``: ``doc_id``, ``n_bytes``, ``spans`` (start and stop of
    each stretch removed) and ``kept`` (the other bytes; a cut may split a
    character). Null and empty texts, and those under 100 bytes, stay as they are.
    Other columns are ignored.
    """
    kind = docs.select(F.col(doc_id)).schema[0].dataType.simpleString()
    rows = saved(docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
                 .mapInArrow(_packed, f"doc {kind}, packed binary, n_bytes long, digest binary")
                 .withColumn("row", F.monotonically_increasing_id()), "packed-texts")
    # A text that equals an earlier one is a repeat as a whole; only the first of them is searched.
    long_ = rows.filter(F.col("n_bytes") >= LENGTH)
    firsts = long_.groupBy("digest").agg(F.min(F.struct("doc", "row")).alias("f")).select("f.*")
    firsts = saved(firsts.repartitionByRange("doc", "row").sortWithinPartitions("doc", "row")
                   .select("row", F.monotonically_increasing_id().alias("node")), "first-texts")
    codes = long_.select("row", "packed", "n_bytes").mapInArrow(_codes, "row long, code long, times long")
    shared = (codes.withColumn("n", F.sum("times").over(Window.partitionBy("code"))).filter("n > 1")
              .groupBy("row").agg(F.collect_list("code").alias("codes")).join(firsts, "row"))
    places = (shared.join(rows.select("row", "packed", "n_bytes"), "row").select("node", "packed", "n_bytes", "codes")
              .mapInArrow(_surroundings, "code long, node long, first long, anchor int, around binary"))
    runs = (_rounds(saved(places, "anchor-places")).groupBy("node").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
            .join(firsts, "node", "right").select("row", "runs", F.lit(False).alias("copy")))
    return (rows.join(runs, "row", "left")
            .select("doc", "packed", "n_bytes", F.coalesce("copy", F.col("n_bytes") >= LENGTH).alias("copy"), "runs")
            .mapInArrow(_cut, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without passages that repeat."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return (remove_repeated_passages(read_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                    F.sha2("kept", 256).alias("kept_sha256")))
