"""Licence scans: which known licence notices and texts a document holds, how completely and where.

Fingerprints of the templates, hashes of short word runs, form an inverted index. They are winnowed:
of every few neighbouring runs the one with the least hash is kept, in templates and texts alike, so
that equal stretches keep equal runs. A notice that is complete enough always has such a stretch; in
short templates it may be too short, and these are indexed with all their runs. So are whole licence
texts, which share long passages with their relatives. Places where enough
fingerprints lie on about the same diagonal are aligned with the template inside a band around that diagonal, which gives the
matched share and the span. SPDX licence tags are read as they stand.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.llm.words import MULTIPLIER, word_hashes

GRAM = 3
WINDOW = 2  # neighbouring runs of which one is kept
RELATED = 400  # words from which on templates share long passages, which only all runs tell apart cheaply
SHORT = 6  # templates of fewer words are found by runs of two: one changed word in five leaves no three
BAND = 8  # words a match may drift from its diagonal, and one more for every 50 words of the template
FILTER_BITS = 20
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]*[\w+]\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]*[\w+]\)*)*)")


@cache
def known_notices() -> dict[str, list[str]]:
    """The notices and whole texts that come with the library, by SPDX licence identifier."""
    folder = files("returnlens.llm") / "license_texts"
    notices = json.loads((folder / "notices.json").read_text("utf-8"))
    for file in sorted(folder.iterdir(), key=lambda f: f.name):
        if file.name.endswith(".txt"):
            notices.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return notices


def gram_hashes(words: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A hash for every run of so many words; shorter texts have none."""
    n = len(words) - gram + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = words[:n]
    for k in range(1, gram):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MULTIPLIER + words[k : n + k]
    return mixed ^ (mixed >> np.uint64(32))


def winnow(hashes: np.ndarray, window: int, places: np.ndarray) -> np.ndarray:
    """Those of the places that hold a fingerprint: the last least hash of some window."""
    if window == 1 or len(hashes) < window:
        return places
    chosen = np.zeros(len(places), bool)
    for start in range(window):  # the window in which the place comes after so many others
        first = places - start
        inside = (first >= 0) & (first + window <= len(hashes))
        least = inside.copy()
        for k in range(window):
            other = hashes[np.where(inside, first + k, 0)]
            least &= other >= hashes[places] if k <= start else other > hashes[places]
        chosen |= least
    return places[chosen]


def changes_allowed(size: int, min_coverage: float) -> int:
    """Words of a template that a match may lack."""
    return size - int(np.ceil(min_coverage * size - 1e-9))


def window_for(size: int, min_coverage: float) -> int:
    """WINDOW if the longest unchanged stretch of every match holds a whole window of runs, else 1; 1 for
    whole licence texts too."""
    changed = changes_allowed(size, min_coverage)
    return WINDOW if size < RELATED and -(-(size - changed) // (changed + 1)) >= GRAM + WINDOW - 1 else 1


@dataclass(frozen=True)
class LicenseIndex:
    names: list[str]
    words: list[np.ndarray]  # word hashes by template
    min_coverage: float  # share of a template's words that a match has
    runs: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    # By run length and window: sorted hashes, their templates and places, and which low bits occur.


def build_index(notices: dict[str, list[str]] | None = None, min_coverage: float = 0.8) -> LicenseIndex:
    """The inverted index of templates given as {licence: [notice text]}, by default the known ones.
    Notices of fewer than two words can't be found."""
    names, words = [], []
    found: dict[tuple[int, int], list[tuple[int, int, int]]] = {(2, 1): [], (GRAM, 1): [], (GRAM, WINDOW): []}
    for name, texts in (known_notices() if notices is None else notices).items():
        for text in texts:
            own = word_hashes(text.encode())[0]
            gram, window = (2, 1) if len(own) < SHORT else (GRAM, window_for(len(own), min_coverage))
            hashes = gram_hashes(own, gram)
            found[gram, window] += [(int(hashes[p]), len(names), p) for p in winnow(hashes, window, np.arange(len(hashes))).tolist()]
            names.append(name)
            words.append(own)
    runs = {}
    for kind, rows in found.items():
        rows.sort()
        hashes = np.array([r[0] for r in rows], np.uint64)
        present = np.zeros(1 << FILTER_BITS, bool)
        present[hashes & np.uint64((1 << FILTER_BITS) - 1)] = True
        runs[kind] = hashes, np.array([r[1] for r in rows], int), np.array([r[2] for r in rows], int), present
    return LicenseIndex(names, words, min_coverage, runs)


def align(template: np.ndarray, words: np.ndarray, begin: int, band: int) -> tuple[int, int, int]:
    """Best local alignment of a template with the words from begin on, at most band words off:
    matched words, first and end word. A match counts 2, a changed, missing or extra word costs 1."""
    m, width = len(template), 2 * band + 1
    near = np.zeros(m + width, np.uint64)  # word begin - band + i; zero outside the text
    low, high = max(0, begin - band), min(len(words), begin - band + len(near))
    near[low - begin + band : high - begin + band] = words[low:high]
    column = np.arange(width)
    # Row i, column c: the best end at template word i and near[i + c - 1].
    score = np.zeros((m + 1, width + 1), np.int32)
    for i in range(1, m + 1):
        best = score[i - 1, :-1] + np.where(near[i - 1 : i - 1 + width] == template[i - 1], 2, -1)
        best = np.maximum(np.maximum(best, score[i - 1, 1:] - 1), 0)
        score[i, :-1] = np.maximum.accumulate(best + column) - column  # extra words to the left
    i, c = (int(x) for x in np.unravel_index(int(score.argmax()), score.shape))
    end, matched = i + c, 0
    while i and score[i, c] > 0:
        equal = near[i + c - 1] == template[i - 1]
        if score[i, c] == score[i - 1, c] + (2 if equal else -1):
            matched += int(equal)
            i -= 1
        elif score[i, c] == score[i - 1, c + 1] - 1:
            i, c = i - 1, c + 1
        else:
            c -= 1
    return matched, begin - band + i + c, begin - band + end


def places_of(template: np.ndarray, words: np.ndarray, at: np.ndarray, place: np.ndarray, min_coverage: float) -> Iterator[tuple[int, int, int]]:
    """Matched words, first and end word of every match of one template, none overlapping. at and
    place are where its runs begin in the text and in the template."""
    m = len(template)
    band = BAND + m // 50
    changed, window = changes_allowed(m, min_coverage), window_for(m, min_coverage)
    # Fingerprints that a match keeps at least: a stretch of n runs has one for every whole window.
    needed = max(1, -(-(m - changed - (GRAM + window - 2) * (changed + 1)) // window) - 2 * band)
    diagonal = at - place
    ordered = np.sort(diagonal)
    near = np.searchsorted(ordered, diagonal + band, "right") - np.searchsorted(ordered, diagonal - band, "left")
    free = words.copy()  # words of earlier matches become zero
    failed: set[int] = set()
    own_runs, text_runs = (gram_hashes(x, GRAM) for x in (template, words)) if window > 1 else (None, None)
    for k in np.flatnonzero(near >= needed).tolist():
        begin = int(diagonal[k])
        if window > 1 and begin not in failed:
            # Fingerprints are few; before the costly alignment, count all runs that are left.
            around = text_runs[max(0, begin - band) : max(0, begin + m + band)]
            if np.isin(own_runs, around).sum() < len(own_runs) - GRAM * changed:
                failed.add(begin)
        while free[at[k]] and begin not in failed:
            matched, a, b = align(template, free, begin, band)
            if matched < min_coverage * m - 1e-9:
                failed.add(begin)
                break
            yield matched, a, b
            free[a:b] = 0


def find_licenses(text: str | None, index: LicenseIndex) -> Iterator[tuple[str, float, int, int]]:
    """Licence, matched share of its notice, first and end character of every notice in a text. Of
    overlapping notices the one with the most matched words counts, then the most complete one."""
    raw = (text or "").encode("utf-8", "replace")
    words, starts, ends = word_hashes(raw)
    hits = []
    for (gram, window), (known, template, place, present) in index.runs.items():
        hashes = gram_hashes(words, gram)
        near = winnow(hashes, window, np.flatnonzero(present[hashes & np.uint64((1 << FILTER_BITS) - 1)]))
        low = np.searchsorted(known, hashes[near], "left")
        sizes = np.searchsorted(known, hashes[near], "right") - low
        k = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
        hits.append(np.stack([template[k], np.repeat(near, sizes), place[k]]))
    number, at, place = np.concatenate(hits, axis=1)
    found = []
    for t in np.unique(number).tolist():
        own = number == t
        size = len(index.words[t])
        found += [(-n, -n / size, a, b, index.names[t]) for n, a, b in places_of(index.words[t], words, at[own], place[own], index.min_coverage)]
    taken = np.zeros(len(words), bool)
    spans = []
    for _, share, a, b, name in sorted(found):
        if not taken[a:b].any():
            taken[a:b] = True
            first, end = int(starts[a]), int(ends[b - 1])
            begin = len(raw[:first].decode("utf-8", "replace"))
            spans.append((begin, begin + len(raw[first:end].decode("utf-8", "replace")), name, -share))
    for tag in TAG.finditer(text or ""):
        names = re.sub(r"\bWITH\s+\S+|[()]", " ", tag[1]).split()
        spans += [(tag.start(), tag.end(), name, 1.0) for name in names if name not in ("AND", "OR")]
    for begin, end, name, share in sorted(spans):
        yield name, share, begin, end


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None, text_col: str = "text", min_coverage: float = 0.8) -> DataFrame:
    """All rows and columns of docs with licenses, an array of (license, coverage, span_start,
    span_end) by place; a column of that name is replaced. An index of one's own brings its own coverage. Null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(index or build_index(min_coverage=min_coverage))

    def scan(texts: pd.Series) -> pd.Series:
        names = ("license", "coverage", "span_start", "span_end")
        return pd.Series([[dict(zip(names, x, strict=True)) for x in find_licenses(t, shared.value)] for t in texts])

    kind = "array<struct<license:string,coverage:double,span_start:long,span_end:long>>"
    return docs.withColumn("licenses", F.pandas_udf(scan, kind).asNondeterministic()(F.col(text_col).cast("string")))
