"""License notices in documents, with how much of the notice is there and where.

Winnowed fingerprints of the notices form an inverted index. A document whose
own winnowed fingerprints hit it is aligned with the notice inside a band
around the hits, so that small changes don't hide a notice. Hits that follow
each other in both form a chain, and the band spans the chain, so that words
put in or left out don't hide it either.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.llm.license_notices import notices as known_notices
from gridmarket.llm.tables import read_table
from gridmarket.llm.words import KeyIndex, flat_text, mix, pieces, ranges

#: Characters per fingerprint, and fingerprints per window; common runs of 15 characters are always found.
GRAM, WINDOW = 8, 8
BAND = 8
#: Hits may shift against each other by this share of the notice.
SLACK = 0.5
#: Notices of more letters are aligned stretch by stretch, from hit to hit.
LONG = 1000
NEAR = 64
#: An alignment beyond the outermost hits ends when its score has fallen by this much.
GIVE_UP = 64
LEAST_COVERAGE = 0.5
_PLAIN = np.zeros(256, np.uint8)
for _b in range(256):
    if chr(_b).isalnum() and _b < 128 or _b >= 128:
        _PLAIN[_b] = ord(chr(_b).lower()) if _b < 128 else _b


def fingerprints(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed fingerprints of a run of letters and their positions."""
    n = len(letters) - GRAM + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.zeros(n, np.uint64)
    for k in range(GRAM):
        codes = codes << np.uint64(8) | letters[k:k + n]
    codes = (mix(codes) >> np.uint64(1)).astype(np.int64)
    lowest, span = codes.copy(), 1
    while span < WINDOW:  # the minimum of the window that starts at each place
        lowest[:-span] = np.minimum(lowest[:-span], lowest[span:]) if span < n else lowest[:-span]
        span *= 2
    chosen = np.zeros(n, bool)
    for k in range(min(WINDOW, n)):
        chosen[k:] |= codes[k:] == lowest[:n - k]
    at = np.flatnonzero(chosen)
    return codes[at], at


def align(notice: np.ndarray, text: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Matched letters of the best local alignment within the band, and its span in ``text``.

    ``shift`` is the position in the text where the notice should begin.
    """
    width = np.arange(2 * band + 1)
    padded = np.concatenate([np.zeros(band + 1, np.uint8), text, np.zeros(len(notice) + 2 * band + 2, np.uint8)])
    score, matched, start = np.zeros(len(width), int), np.zeros(len(width), int), np.zeros(len(width), int)
    best = (0, 0, 0, 0)
    for i, letter in enumerate(notice):
        at = np.clip(shift + i + width - band, -band - 1, len(text) + band)
        same = padded[at + band + 1] == letter
        fresh = score <= 0
        score, matched, start = np.where(fresh, 0, score), np.where(fresh, 0, matched), np.where(fresh, at, start)
        skipped = np.append(score[1:] - 1, -1)  # a letter of the notice is missing in the text
        score = score + np.where(same, 1, -1)
        take = skipped > score
        matched = np.where(take, np.append(matched[1:], 0), matched + same)
        start = np.where(take, np.append(start[1:], 0), start)
        score = np.maximum(score, skipped)
        source = np.maximum.accumulate((score + width) * len(width) + width) % len(width)  # letters of the text that the notice lacks
        score, matched, start = score[source] - (width - source), matched[source], start[source]
        top = int(score.argmax())
        if score[top] > best[0]:
            best = (int(score[top]), int(matched[top]), int(start[top]), int(at[top]) + 1)
    return best[1:]


def align_stretch(one: np.ndarray, two: np.ndarray, whole: bool = True) -> tuple[int, int, int]:
    """Score, matched letters and used letters of ``two`` of the best alignment from the start of both stretches.

    It goes to the end of both, or unless ``whole`` as far as it gains.
    """
    unit = 1 << 24  # a number holds the score, in these units, and the matched letters
    skips = unit * np.arange(len(two) + 1)
    row, best, used = -skips, 0, 0
    for letter in one:
        matched = row[:-1] + np.where(two == letter, unit + 1, -unit)
        row = row - unit
        np.maximum(row[1:], matched, out=row[1:])
        row = np.maximum.accumulate(row + skips) - skips
        if not whole:
            top = int(row.argmax())
            if row[top] > best:
                best, used = int(row[top]), top
            elif row[top] < best - GIVE_UP * unit:
                break
    return (*divmod(int(row[-1]), unit), len(two)) if whole else (*divmod(best, unit), used)


def in_order(hits: np.ndarray) -> list[tuple[int, int]]:
    """The longest run of hits (place in the text, place in the notice) that follow each other in both."""
    ends, last, before = [], [], []
    hits = hits[np.lexsort((-hits[:, 1], hits[:, 0]))].tolist()
    for k, (_, place) in enumerate(hits):
        n = bisect_left(ends, place)
        before.append(last[n - 1] if n else -1)
        ends[n:n + 1], last[n:n + 1] = [place], [k]
    run, k = [], last[-1]
    while k >= 0:
        run.append(tuple(hits[k]))
        k = before[k]
    return run[::-1]


def align_long(notice: np.ndarray, text: np.ndarray, hits: np.ndarray, least: float) -> tuple[int, int, int]:
    """Like :func:`align` for a long notice: its hits in the text cut both into stretches, and each stretch is aligned.

    What lies further than ``NEAR`` letters from every hit has no long run in common and counts as different. Nothing
    is aligned if fewer than ``least`` letters lie near a hit.
    """
    run = in_order(hits)
    if np.minimum(np.diff([-NEAR, *(place for _, place in run), len(notice) + NEAR]), 2 * NEAR).sum() < least:
        return 0, 0, 0
    top, total, matched, first, best = 0, 0, 0, 0, (0, 0, 0)
    for k, ((at, place), (next_at, next_place)) in enumerate(zip(run, run[1:])):
        one, two = notice[place:next_place], text[at:next_at]
        if len(one) == len(two) and (one == two).all():
            score = same = len(one)
        else:
            far = max(0, len(one) - 2 * NEAR, len(two) - 2 * NEAR)
            one, two = (np.concatenate([part[:NEAR], part[-NEAR:]]) if len(part) > 2 * NEAR else part for part in (one, two))
            score, same, _ = align_stretch(*sorted((one, two), key=len))
            score -= far
        if total <= 0:
            total, matched, first = 0, 0, k
        total, matched = total + score, matched + same
        if total > top:
            top, best = total, (matched, first, k + 1)
    matched, first, last = best
    (at, place), (end, end_place) = run[first], run[last]
    _, before, back = align_stretch(notice[:place][::-1], text[max(0, at - 2 * place):at][::-1], False)
    rest = len(notice) - end_place
    _, after, on = align_stretch(notice[end_place:], text[end:end + 2 * rest], False)
    return before + matched + after, at - back, end + on


def chains(hits: np.ndarray, lengths: list[int]) -> list[list]:
    """Join hits (text, notice, place in the text, place in the notice; sorted) that follow each other in both.

    Each chain has its text and notice, its first and last place in the notice
    and in the text, and its lowest, highest and last shift between the two.
    """
    found, near, current = [], [], None
    for row, notice, at, place in hits.tolist():
        if current != (row, notice):
            near, current = [], (row, notice)
            slack = max(BAND, int(SLACK * lengths[notice]))
        near = [c for c in near if at - c[5] <= lengths[notice] + slack]
        shift = at - place
        fits = [c for c in near if c[3] < place and c[5] < at and abs(shift - c[8]) <= slack]
        if fits:
            chain = min(fits, key=lambda c: abs(shift - c[8]))
            chain[3], chain[5], chain[6], chain[7], chain[8] = place, at, min(chain[6], shift), max(chain[7], shift), shift
        else:
            near.append([row, notice, place, place, at, at, shift, shift, shift])
            found.append(near[-1])
    return found


def parsed(notice: str) -> tuple[np.ndarray, re.Pattern]:
    """The letters and digits of a notice, and a pattern of those in braces."""
    plain = lambda text: (lambda letters: letters[letters > 0])(_PLAIN[np.frombuffer(text.encode(), np.uint8)])
    return plain(notice), re.compile(b".*".join(re.escape(plain(part).tobytes()) for part in re.findall(r"{(.*?)}", notice)), re.S)


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, doc_id: str = "doc_id", text: str = "text",
                  least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """One row per notice found: ``doc_id``, ``license``, ``coverage``, ``span_start`` and ``span_end``.

    ``coverage`` is the share of the notice's letters and digits that match; the
    span counts characters of the whole text. Where notices overlap, the one with
    most matching letters is reported. Without ``notices``, those of the common
    licenses and their full texts are looked for. The index of the notices is sent to every
    task. Null and empty texts hold no notice;
    repeated rows are reported each.
    """
    plain = [(name, *parsed(notice)) for name, notice in notices or known_notices()]
    posts = sorted({(int(c), k, int(p)) for k, (_, letters, _) in enumerate(plain) for c, p in zip(*fingerprints(letters))})
    codes, first = np.unique([c for c, _, _ in posts], return_index=True)
    shared = docs.sparkSession.sparkContext.broadcast((KeyIndex.build(codes.astype(np.int64)), np.append(first, len(posts)), np.array(posts)[:, 1:], plain))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, first, posts, plain = shared.value
        index, lengths = KeyIndex(slots), [len(own) for _, own, _ in plain]
        for batch in pieces(batches, 0):
            data, offsets = flat_text(batch.column(0))
            letters = _PLAIN[data]
            place = np.flatnonzero(letters)
            letters, cuts = letters[place], np.searchsorted(place, offsets)
            codes, at = fingerprints(letters)
            hits = index.find(codes)
            at, hits = at[hits >= 0], hits[hits >= 0]
            counts = first[hits + 1] - first[hits]
            posted, at = posts[ranges(first[hits], counts)].reshape(-1, 2), np.repeat(at, counts)
            row = np.searchsorted(cuts, at, "right") - 1
            hits = np.column_stack([row, posted[:, 0], at, posted[:, 1]])
            hits = hits[np.lexsort(hits.T[::-1])]
            matches, aligned = [], {}
            for row, notice, first_place, last_place, first_at, last_at, low, high, _ in chains(hits, lengths):
                name, own, told = plain[notice]
                if last_place - first_place + 3 * GRAM + 2 * WINDOW < least_coverage * len(own):
                    continue
                if low == high and low >= cuts[row] and high + len(own) <= cuts[row + 1] and (letters[low:low + len(own)] == own).all():
                    matches.append((len(own), 1.0, row, name, low, low + len(own)))
                    continue
                band = (high - low + 1) // 2 + BAND
                around = int(SLACK * len(own)) if len(own) > LONG else 2 * BAND
                start, stop = max(int(cuts[row]), low - around), min(int(cuts[row + 1]), high + len(own) + around)
                if told.search(letters[start:stop].tobytes()):
                    if len(own) > LONG:
                        done = aligned.setdefault((row, notice), [])
                        if any(b <= first_at and last_at < e for b, e in done):
                            continue
                        near = hits[(hits[:, 0] == row) & (hits[:, 1] == notice) & (hits[:, 2] >= start) & (hits[:, 2] < stop), 2:]
                        matched, begin, end = align_long(own, letters[start:stop], near - [start, 0], least_coverage * len(own))
                        done.append((start + begin, start + end) if matched >= least_coverage * len(own) else (start, stop))
                    else:
                        matched, begin, end = align(own, letters[start:stop], (low + high) // 2 - start, band)
                    begin, end = start + max(begin, 0), min(start + end, stop)
                    if matched >= least_coverage * len(own) and told.search(letters[begin:end].tobytes()):
                        matches.append((matched, matched / len(own), row, name, begin, end))
            found, taken = set(), {}
            for _, coverage, row, name, begin, end in sorted(matches, key=lambda m: (-m[0], -m[1], m[2:])):
                if all(end <= b or e <= begin for b, e in taken.setdefault(row, [])):
                    taken[row].append((begin, end))
                    start, end = place[begin], place[end - 1] + 1
                    before = int(((data[offsets[row]:start] & 0xC0) != 0x80).sum())
                    found.add((row, name, coverage, before, before + int(((data[start:end] & 0xC0) != 0x80).sum())))
            rows, *columns = zip(*sorted(found)) if found else [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)], names)

    names = ["doc_id", "license", "coverage", "span_start", "span_end"]
    kinds = [pa.string(), pa.float64(), pa.int64(), pa.int64()]
    rows = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("doc_id"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, license string, coverage double, "
                                "span_start long, span_end long")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the license notices in all documents."""
    return find_licenses(read_table(spark, folder, "documents"))
