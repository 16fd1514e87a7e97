"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

The frequent words of the corpus are encoded once and compiled into a
transducer that all workers map into memory. Other words are merged exactly,
pair by pair, many words at a time. Ids equal those of the tokenizer file.
"""

import hashlib
import io
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmarket.llm.lexicon import Lexicon, compile_lexicon
from gridmarket.llm.tables import most_frequent, read_table, saved
from gridmarket.llm.words import EXACT, KeyIndex, pieces, ranges, word_codes
from gridmarket.session import work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
LEXICON_WORDS = 80_000
#: A word enters the count of a stretch of text if it makes up this share of the stretch's words.
LEAST_SHARE = 1 / 400_000
STRETCH_BYTES = 1 << 25
OTHER, LETTER, NUMBER, SPACE = range(4)
#: Letters and numbers that Unicode 16 added and the tokenizer knows, first and last code point.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
]


def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        kind = unicodedata.category(char)[0]
        if kind in "LN":
            kinds[code] = LETTER if kind == "L" else NUMBER
        elif char.isspace() and not 0x1C <= code <= 0x1F:
            kinds[code] = SPACE
    for kind, spans in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in spans:
            kinds[first:last + 1] = kind
    return kinds


def word_starts(chars: np.ndarray, edges: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Mark where the words of byte-level BPE start; ``edges`` marks where texts start.

    A word is a run of letters, of numbers or of other signs, led by a space if
    there is one, or an English ending like ``'s``. White space before a word
    is a word of its own, but for the last character.
    """
    kind, blank = kinds[chars], chars == 32
    starts = edges.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    starts[:-1] |= space[:-1] & ~space[1:] & ~edges[1:]
    starts[1:] &= ~(~space[1:] & blank[:-1]) | edges[1:]

    quotes = np.flatnonzero(chars == 39)
    before = np.maximum(quotes - 1, 0)
    quotes = quotes[edges[quotes] | (kind[before] != OTHER) & ~blank[before]]
    padded, edge = np.append(chars, [0, 0, 0]), np.append(edges, [True] * 3)
    first, second = padded[quotes + 1], padded[quotes + 2]
    one = np.isin(first, [ord(c) for c in "stmd"]) & ~edge[quotes + 1]
    two = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        two |= (first == ord(a)) & (second == ord(b))
    two &= ~edge[quotes + 1] & ~edge[quotes + 2]
    starts = np.append(starts, [False] * 3)
    starts[quotes[one | two] + 1] = False
    starts[quotes[one] + 2] = starts[quotes[two] + 3] = True
    return starts[:len(chars)]


class BytePairs:
    """The merges and the vocabulary of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        # Byte-level vocabularies write bytes that don't print as the code points from 256 on.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printed}))}
        tokens = {i: bytes(byte[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens |= {i: token.encode() for token, i in self.special.items()}
        self.size = max(tokens) + 1
        self.lengths = np.array([len(tokens.get(i, b"")) for i in range(self.size)])
        self.places = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(self.size)), np.uint8)
        self.byte_ids = np.zeros(256, np.int64)
        for char, b in byte.items():
            self.byte_ids[b] = vocab[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in merges] + [0])
        self.pairs = KeyIndex.build(np.array([vocab[a] * self.size + vocab[b] for a, b in merges]))
        self.kinds = character_kinds()

    @classmethod
    def of(cls, state: dict) -> "BytePairs":
        """The tokenizer with the attributes of another one, as broadcast to the workers."""
        pairs = cls.__new__(cls)
        pairs.__dict__.update(state)
        return pairs

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``data[start:end]``, one after the other, and the number of ids of each.

        In each round every word merges its pair of the lowest rank, wherever
        it occurs; of overlapping pairs the left one is merged.
        """
        none, pairs = len(self.merged) - 1, KeyIndex(self.pairs)
        ids = self.byte_ids[data[ranges(starts, ends - starts)]]
        word = np.repeat(np.arange(len(starts)), ends - starts)
        done_ids, done_words = [], []
        while len(ids):
            ranks = np.full(len(ids), none)
            inner = np.flatnonzero(word[1:] == word[:-1])
            known = pairs.find(ids[inner] * self.size + ids[inner + 1])
            ranks[inner] = np.where(known < 0, none, known)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(ids))))
            over = best == none
            done_ids.append(ids[over])
            done_words.append(word[over])
            hits = np.flatnonzero((ranks == best) & ~over)
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(hits) != 1)[:len(hits)], np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            ids[hits] = self.merged[ranks[hits]]
            over[hits + 1] = True
            ids, word = ids[~over], word[~over]
        word = np.concatenate(done_words) if done_words else np.zeros(0, np.int64)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_ids)[order] if done_ids else ids, np.bincount(word, minlength=len(starts))

    def split(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all texts; start and end of each word; special id of each word, else -1; first word of each text."""
        texts = [t or "" for t in texts]
        parts, special, counts = texts, None, np.ones(len(texts), np.int64)
        pattern = "|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True))
        if pattern and any(t in text for text in texts for t in self.special):
            cut = [re.split(f"({pattern})", text) for text in texts]
            parts, counts = [p for c in cut for p in c], np.array([len(c) for c in cut])
            special = np.array([self.special.get(p, -1) if i % 2 else -1 for c in cut for i, p in enumerate(c)])
        joined = "".join(parts)
        data = np.frombuffer(joined.encode(), np.uint8)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        edges = np.zeros(len(chars) + 1, bool)
        edges[offsets] = True
        marks = word_starts(chars, edges[:-1], self.kinds) if len(chars) else edges[:-1]
        if special is not None:
            for part in np.flatnonzero(special >= 0):
                marks[offsets[part] + 1:offsets[part + 1]] = False
        at = np.flatnonzero(marks)
        own = np.full(len(at), -1)
        if special is not None:
            own = special[np.searchsorted(offsets, at, "right") - 1]
        place = np.zeros(len(chars) + 1, np.int64)
        np.cumsum(1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF), out=place[1:])
        texts_at = offsets[np.concatenate([[0], np.cumsum(counts)])]
        return data, place[at], place[np.append(at[1:], len(chars))] if len(at) else at, own, np.searchsorted(at, texts_at)

    def encode(self, texts: list[str | None], lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the offset of each text's ids."""
        data, starts, ends, own, first = self.split(texts)
        found = lexicon.find(data, starts, ends)
        known, rare = np.flatnonzero((found >= 0) & (own < 0)), np.flatnonzero((found < 0) & (own < 0))
        lengths = np.ones(len(starts), np.int64)
        known_ids, lengths[known] = lexicon.ids(found[known])
        rare_ids, lengths[rare] = self.merge(data, starts[rare], ends[rare])
        place = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.repeat(own, lengths)
        ids[ranges(place[known], lengths[known])] = known_ids
        ids[ranges(place[rare], lengths[rare])] = rare_ids
        return ids, place[first]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts that ids stand for; invalid UTF-8 is replaced."""
        lengths = self.lengths[ids]
        data = self.letters[ranges(self.places[ids], lengths)].tobytes()
        cuts = np.concatenate([[0], np.cumsum(lengths)])[offsets].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


def frequent_words(docs: DataFrame, shared, text: str = "text", most: int = LEXICON_WORDS) -> list[bytes]:
    """At most ``most`` of the frequent words of all texts, for the lexicon; ``shared`` is the broadcast tokenizer.

    Tasks report the words that make up a least share of some stretch of text.
    A word that is frequent in the corpus is so in at least one stretch.
    """
    def tally(found: list[tuple[np.ndarray, np.ndarray, pa.Array]]) -> pa.RecordBatch:
        codes, at, inverse = np.unique(np.concatenate([c for c, _, _ in found]), return_index=True, return_inverse=True)
        counts = np.bincount(inverse, np.concatenate([n for _, n, _ in found]), len(codes)).astype(np.int64)
        often = counts >= max(2, counts.sum() * LEAST_SHARE)
        words = pa.concat_arrays([w for _, _, w in found]).take(pa.array(at[often]))
        return pa.RecordBatch.from_arrays([words, pa.array(counts[often])], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, found, size = BytePairs.of(shared.value), [], 0
        for batch in pieces(batches, 0):
            data, starts, ends, own, _ = pairs.split(batch.column(0).to_pylist())
            starts, ends = starts[own < 0], ends[own < 0]
            codes, at, counts = np.unique(word_codes(data, starts, ends, EXACT), return_index=True, return_counts=True)
            lengths = ends[at] - starts[at]
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            letters = data[ranges(starts[at], lengths)]
            found.append((codes, counts, pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])))
            size += len(data)
            if size >= STRETCH_BYTES:
                yield tally(found)
                found, size = [], 0
        if found:
            yield tally(found)

    counts = saved(docs.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "words")
    return sorted(bytes(row["word"]) for row in most_frequent(counts, "n", most).select("word").collect())


def share_lexicon(spark: SparkSession, pairs: BytePairs, words: list[bytes]) -> str:
    """Compile sorted words and hand the file to all executors; returns its name there.

    The file lies in the shared checkpoint folder, from which each executor
    fetches it, a replacement for a lost one too.
    """
    lengths = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(lengths)
    ids, counts = pairs.merge(np.frombuffer(b"".join(words), np.uint8), ends - lengths, ends)
    content = io.BytesIO()
    np.save(content, compile_lexicon(words, [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] if words else []))
    folder = work_dir(spark, "lexicon")
    name = f"{folder.rsplit('/', 1)[-1]}.npy"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    stream.write(content.getvalue())
    stream.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def _with_tokens(docs: DataFrame, tokenizer: str, text: str, keep: list[str] | None, fields: str, columns) -> DataFrame:
    """Add what ``columns(pairs, ids, offsets)`` makes of each text's ids."""
    spark = docs.sparkSession
    pairs = BytePairs(tokenizer)
    shared = spark.sparkContext.broadcast(vars(pairs))
    name = share_lexicon(spark, pairs, frequent_words(docs, shared, text))
    added = StructType.fromDDL(fields)
    keep = [c for c in docs.columns if (keep is None or c in keep) and c.lower() not in added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, lexicon = BytePairs.of(shared.value), Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))
        for batch in pieces(batches, 0):
            ids, offsets = pairs.encode(batch.column(0).to_pylist(), lexicon)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns(pairs, ids, offsets)], [*keep, *added.names])

    rows = docs.select(F.col(text).alias("_text"), *[F.col(f"`{c}`") for c in keep])
    return rows.mapInArrow(run, StructType(rows.schema.fields[1:] + added.fields))


def encode(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the token ids of each whole text, and ``n_tokens``; null texts have none.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, ``keep`` the
    columns to return beside the new ones (default: all). Columns of the new
    names are replaced. Strings of special tokens in a text become those tokens.
    """
    def columns(_, ids: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())), pa.array(np.diff(offsets))]

    return _with_tokens(docs, tokenizer, text, keep, "ids array<int>, n_tokens long", columns)


def decode(tokens: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids of each row stand for; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(vars(BytePairs(tokenizer)))

    @F.pandas_udf("string")
    def run(column: pd.Series) -> pd.Series:
        rows = [np.zeros(0, np.int64) if row is None else np.asarray(row, np.int64) for row in column]
        offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int64)
        return pd.Series(BytePairs.of(shared.value).decode(np.concatenate([np.zeros(0, np.int64), *rows]), offsets))

    return tokens.withColumn("decoded", run(ids))


def token_digests(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode and decode each whole text and add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The first digest is of the ids as little-endian 32-bit integers, the second
    of the decoded text; both tell whether two runs agree without keeping ids.
    """
    def columns(pairs: BytePairs, ids: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        packed, cuts = memoryview(ids.astype("<u4").tobytes()), (4 * offsets).tolist()
        return [pa.array(np.diff(offsets)),
                pa.array([hashlib.sha256(packed[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])], pa.string()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in pairs.decode(ids, offsets)], pa.string())]

    return _with_tokens(docs, tokenizer, text, keep, "n_tokens long, ids_sha256 string, decoded_sha256 string", columns)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents and return the digests of ids and texts."""
    return token_digests(read_table(spark, folder, "documents"), tokenizer_path(), keep=["doc_id"])
