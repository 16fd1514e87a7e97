"""Near duplicates by HyperMinHash.

A document is the set of its 5-word shingles. Each of 504 registers keeps the
smallest of its shingles' hashes, compressed to the number of leading zeros and
ten more bits. Half of the registers form bands. Documents that agree in all
registers of some band are candidates; the share of equal registers, less the share that collides by
chance, estimates their similarity, and the full sets confirm it.

Groups of near copies can be large, so candidates are not all confirmed. First
each document is compared with the hub of each band: the one that shares most
bands with others, so the most typical of its group. After that only documents
that are still in different components are compared with each other, group by
group, and each group returns only the links that join components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.llm.graph import compare_within, components
from gridmarket.llm.tables import passing_tables, read_table, row_key, rows_with_keys, saved
from gridmarket.llm.words import flat_text, mix, pieces, word_codes, word_spans

SHINGLE_WORDS = 5
#: A random odd factor for each place in a shingle, so that the order of its words counts.
PLACES = np.random.default_rng(23).integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SIMILARITY_PERCENT = 75
BANDS, BAND_REGISTERS = 42, 6
BANDED = BANDS * BAND_REGISTERS
REGISTERS = 2 * BANDED
MANTISSA_BITS = 10
#: Chance that unequal minima share a register: equal zeros in a third of cases, then equal bits.
COLLISION = 1 / 3 / (1 << MANTISSA_BITS)
#: Estimates this far below the wanted similarity are still confirmed: five standard errors.
ESTIMATE_MARGIN = 5 * (0.75 * 0.25 / REGISTERS) ** 0.5
ROUGH_MARGIN = 0.2
LEAST_ESTIMATE = SIMILARITY_PERCENT / 100 - ESTIMATE_MARGIN


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit codes.

    A text of fewer than five words has its whole word sequence as one shingle,
    a text without words has none.
    """
    data, offsets = flat_text(column)
    starts, ends, first = word_spans(data, offsets)
    codes = word_codes(data, starts, ends)
    rows = np.zeros(len(codes), np.uint64)
    for k in range(SHINGLE_WORDS):
        rows[:max(0, len(codes) - k)] += codes[k:] * PLACES[k]
    rows = mix(rows)
    sets = []
    for low, high in zip(first.tolist(), first[1:].tolist()):
        if high - low >= SHINGLE_WORDS:
            sets.append(np.unique(rows[low:high - SHINGLE_WORDS + 1]))
        else:
            whole = (codes[low:high] * PLACES[:high - low]).sum(keepdims=True) + np.uint64(high - low)
            sets.append(mix(whole) if high > low else codes[:0])
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of compressed registers per non-empty set."""
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets[:-1]])]).astype(np.int64)
    draws = np.random.default_rng(17).integers(0, 1 << 32, (REGISTERS, 2), dtype=np.uint32)
    lowest = np.empty((len(sets), REGISTERS), np.uint32)
    for k, (factor, offset) in enumerate(draws):
        spread = (hashes ^ offset) * (factor | np.uint32(1))
        lowest[:, k] = np.minimum.reduceat(spread, first)
    part, exponent = np.frexp(lowest.astype(np.float64))  # 32 - exponent leading zeros, then the bits after the first one
    bits = np.where(lowest > 0, (2 * part - 1) * (1 << MANTISSA_BITS), 0).astype(np.uint16)
    return ((32 - exponent).astype(np.uint16) << MANTISSA_BITS) | bits


def similar(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether the estimated similarity of register rows is high enough to confirm it."""
    equal = (first == second).mean(-1)
    return (equal - COLLISION) / (1 - COLLISION) >= LEAST_ESTIMATE


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, 0):
        sets = shingle_sets(batch.column(0))
        full = [s for s in sets if len(s)]
        sketched = iter(registers(full)) if full else iter(())
        codes = [pa.array([int(code(s)) if len(s) else 0 for s in sets], pa.int64())
                 for code in (lambda s: s.sum().view(np.int64), lambda s: np.bitwise_xor.reduce(mix(s + np.uint64(1))).view(np.int64))]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[1:], pa.array([len(s) for s in sets], pa.int64()), *codes,
             pa.array([next(sketched).tobytes() if len(s) else None for s in sets], pa.binary())],
            ["doc", "n_shingles", "set_a", "set_b", "registers"])


def _similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        one, two = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, REGISTERS) for k in (2, 3))
        yield batch.select([0, 1]).filter(pa.array(similar(one, two), pa.bool_()))


def _open_links(part: pa.Table, block: np.ndarray) -> pa.Table:
    """Links between documents of one band's group that are in different components.

    Similar registers make a pair a candidate, and the full sets decide. Components
    that a link joins count as one from then on, so there are fewer links than
    documents. A pair that agrees in several bands is compared in the first of them only.
    """
    node, component = part["node"].to_numpy(), part["component"].to_numpy().copy()
    rows = np.frombuffer(b"".join(part["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
    band, across = part["band"].to_numpy(), len(block) > 0 and block.min() != block.max()
    some = np.ascontiguousarray(rows[:, ::8])  # an eighth of the registers rules most pairs out
    sets = part["set"].combine_chunks()
    stops, codes = sets.offsets.to_numpy(), sets.values.to_numpy() if len(node) else None
    size, found = np.diff(stops), []
    for i in range(len(node) - 1):
        open_ = component[i + 1:] != component[i]
        if across:
            open_ &= block[i + 1:] != block[i]
        if not open_.any():
            continue
        equal = np.count_nonzero(some[i + 1:] == some[i], axis=1)
        others = i + 1 + np.flatnonzero(open_ & (equal >= (LEAST_ESTIMATE - ROUGH_MARGIN) * some.shape[1]))
        others = others[similar(rows[others], rows[i])]
        agree = (rows[others, :BANDED] == rows[i, :BANDED]).reshape(-1, BANDS, BAND_REGISTERS).all(-1)
        others = others[agree.argmax(1) == band[i]] if len(others) else others
        own = codes[stops[i]:stops[i + 1]]
        for j in others.tolist():
            if component[i] != component[j]:
                theirs = codes[stops[j]:stops[j + 1]]
                at = np.minimum(np.searchsorted(theirs, own), len(theirs) - 1)
                both = np.count_nonzero(theirs[at] == own)
                if 100 * both >= SIMILARITY_PERCENT * (size[i] + size[j] - both):
                    found.append((node[i], node[j]))
                    component[component == component[j]] = component[i]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = F.size(F.array_intersect("set", "other")).cast("long")
    return (pairs.join(sets.select(F.col("node").alias("a"), "set"), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("set").alias("other")), "b")
            .filter(100 * both >= SIMILARITY_PERCENT * (F.size("set") + F.size("other") - both)).select("a", "b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", key: str | None = None) -> DataFrame:
    """Group documents linked by a shingle similarity of 0.75 or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to) and ``kept`` (whether
    that is its own). Null, empty and blank texts have no shingles, link with
    nothing and are kept. Equal sets form one class, which is compared once.
    All rows with the id that stays are marked as kept, unless ``key`` names a
    column that tells unlike rows apart: then only rows with the smallest key stay, and the
    result has the column ``key`` as well. Other columns are ignored.
    """
    own = F.struct(F.col(doc_id).alias("doc_id"), (F.col(key) if key else F.lit(0)).alias("key"), F.xxhash64(F.lit(1), text).alias("m"), F.xxhash64(F.lit(2), text).alias("n"))
    texts = docs.select(F.col(text).alias("text"), own.alias("doc"))
    kind = texts.schema["doc"].dataType.simpleString()
    sketches = saved(texts.mapInArrow(_sketch, f"doc {kind}, n_shingles long, set_a long, set_b long, registers binary")
                     .withColumn("row", F.monotonically_increasing_id()), "sketches")
    alike = ["n_shingles", "set_a", "set_b"]
    classes = saved(sketches.filter("n_shingles > 0").groupBy(*alike).agg(F.min("row").alias("node")), "classes")

    width = 2 * BAND_REGISTERS
    band_keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.substring("registers", b * width + 1, F.lit(width))))
    bands = (sketches.filter("n_shingles > 0").select(F.col("row").alias("node"), band_keys.alias("keys"))
             .join(classes.select("node"), "node").select("node", F.posexplode("keys").alias("band", "key")))
    sizes = bands.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    shared = saved(bands.join(sizes, "key"), "shared")
    typical = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = (shared.join(typical, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("hub"))
            .select("key", F.col("hub.node").alias("hub")))

    # Only texts that share a band with another one are read again for their full sets, and only their registers are needed from here on.
    wanted = typical.select("node").join(sketches.select(F.col("row").alias("node"), "doc", "n_shingles", "registers"), "node")
    nodes = saved(texts.join(wanted, "doc").select("text", "node", "n_shingles", "registers")
                  .mapInArrow(_node_sets, "node long, n_shingles long, registers binary, set array<long>").dropDuplicates(["node"]), "nodes")
    side = lambda name, row: nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("registers").alias(row))
    pairs = (shared.join(hubs, "key").filter("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
             .join(side("a", "one"), "a").join(side("b", "two"), "b")
             .filter(100 * F.least("n_a", "n_b") >= SIMILARITY_PERCENT * F.greatest("n_a", "n_b"))
             .select("a", "b", "one", "two").mapInArrow(_similar_pairs, "a long, b long"))
    links = saved(_confirmed(pairs, nodes), "links")

    placed = (shared.select("key", "band", "node").join(components(links), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    members = saved(placed.join(mixed.select("key"), "key"), "members")
    found = compare_within(members, _open_links, "a long, b long", nodes.select("node", "registers", "set"))
    groups = components(links.union(saved(found, "links")))

    rows = saved(sketches.select("doc.doc_id", "doc.key", *alike).join(classes, alike, "left")
                 .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "rows")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")
    names = rows.filter("component is not null").groupBy("component").agg(F.min(order).alias("best"))
    return (rows.join(names, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("best.doc_id", "doc_id").alias("component_id"),
                    (F.col("best").isNull() | F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("key") == F.col("best.key"))).alias("kept"),
                    *(["key"] if key else [])))


def _node_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, 0):
        sets = [np.sort(s.view(np.int64)) for s in shingle_sets(batch.column(0))]
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sets, pa.list_(pa.int64()))], ["node", "n_shingles", "registers", "set"])


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, and all others, with all their columns; ids may repeat or be null."""
    with passing_tables(docs.sparkSession):
        groups = near_duplicates(docs.select("doc_id", "text", row_key(docs).alias("key")), key="key")
        kept = saved(groups.filter("kept and n_shingles > 0").select("key"), "kept", lasting=True)
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return rows_with_keys(docs, kept).union(docs.filter(~has_words))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near duplicates among all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
