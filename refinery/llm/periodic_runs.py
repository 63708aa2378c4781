"""Periodic runs: stretches of a text whose words repeat with a fixed period.

A run is a stretch with smallest period q, at least ``least`` words and two periods
long, that no neighbouring word extends. Runs are found with a dictionary of basic
factors: every factor whose length is a power of two gets a name, built from the
names of its halves, and only factors that occur again are carried to the next
length. Where a factor occurs again within twice its length, the distance is
proposed as a period; neighbouring positions with equal distances are one proposal.
Each proposal is extended word by word in both directions, once for each run, and
proposals that reach the same run leave only its smallest period.

Texts are independent of each other, so tasks read them where they lie and nothing
is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.words import word_hashes

#: Fewest words of a run.
LEAST = 12
#: About so many words are named together; a longer text goes alone.
WORDS_TOGETHER = 200_000

RUN = "struct<start: bigint, length: bigint, period: bigint>"


Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def merged(first: np.ndarray, last: np.ndarray, distance: np.ndarray) -> Matches:
    """Overlapping and adjacent stretches of equal distance as one, by distance, then position."""
    order = np.lexsort((first, distance))
    first, last, distance = first[order], last[order], distance[order]
    above = distance * (last.max(initial=0) + 2)  # keeps the stretches of different distances apart
    reach = np.maximum.accumulate(above + last)
    new = np.ones(len(first), bool)
    new[1:] = (above + first)[1:] > reach[:-1] + 1
    edges = np.flatnonzero(np.append(new, True))
    return first[edges[:-1]], (reach - above)[edges[1:] - 1], distance[edges[:-1]]


def near_repeats(names: np.ndarray, at: np.ndarray, span: int) -> Matches:
    """First match, last match and distance of words that agree because a factor recurs within twice its length.

    ``names`` and ``at`` hold each factor's occurrences together and in order. Those at
    most half a factor apart differ by the factor's own period: they form a progression.
    Further apart, the members of one progression and of the next three are compared by
    all distances that occur between them.
    """
    gap = np.diff(at)
    tight = (names[1:] == names[:-1]) & (2 * gap <= span)
    head = np.flatnonzero(np.append(True, ~tight))
    tail = np.append(head[1:], len(at)) - 1
    more = tail - head
    step = np.where(more > 0, np.append(gap, 0)[head], 0)
    several = more > 0
    found = [(at[head[several]], (at[tail] - step)[several], step[several])]
    for ahead in (1, 2, 3):
        apart = at[head[ahead:]] - at[tail[:-ahead]]
        k = np.flatnonzero((names[head[ahead:]] == names[head[:-ahead]]) & (apart <= 2 * span))
        apart, steps = apart[k], np.maximum(step[k], step[k + ahead])
        times = 1 + np.minimum(more[k] + more[k + ahead], (2 * span - apart) // np.maximum(steps, 1))
        t = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        k, apart, steps = (np.repeat(x, times) for x in (k, apart, steps))
        found.append((at[tail[k]] - np.minimum(t, more[k]) * steps,
                      at[tail[k]] - np.maximum(0, t - more[k + ahead]) * steps, apart + t * steps))
    first, last, distance = (np.concatenate(c) for c in zip(*found))
    return merged(first, last + span - 1, distance)


def proposals(words: np.ndarray, least: int) -> Matches:
    """Stretches of words that agree with those one proposed period later.

    A run of ``least`` words has room for a factor of a third of that length and
    its next occurrence, so shorter factors are named but propose nothing.
    """
    at = np.arange(len(words))
    names, span = words, 1
    found = [(at[:0],) * 3]
    while len(at) > 1:
        order = np.argsort(names, kind="stable")
        ranked, placed = names[order], at[order]
        if span * 6 > least:
            found.append(near_repeats(ranked, placed, span))
        # Only factors that occur twice can be halves of longer ones that do.
        again = ranked[1:] == ranked[:-1]
        repeated = np.append(again, False) | np.append(False, again)
        rank = np.cumsum(np.append(True, ~again))
        name_at = np.zeros(len(words) + span, np.int64)
        name_at[placed[repeated]] = rank[repeated]
        at = np.flatnonzero(name_at[:len(words)])
        at = at[name_at[at + span] > 0]
        names = name_at[at] * (len(words) + 1) + name_at[at + span]
        span *= 2
    return merged(*(np.concatenate(c) for c in zip(*found)))


def matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values agree."""
    n, done, step = min(len(a), len(b)), 0, 32
    a, b = a[:n], b[:n]
    while done < n:
        differ = a[done:done + step] != b[done:done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return n


def runs(words: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``words``, by start, then period."""
    first, last, period = proposals(words, least)
    smallest: dict[tuple[int, int], int] = {}
    done = (0, -1)  # period and last match of the latest stretch
    for lo, hi, q in zip(first.tolist(), last.tolist(), period.tolist()):
        if (q, hi) <= done:
            continue
        hi += 1 + matching(words[hi + 1:], words[hi + 1 + q:])
        lo -= matching(words[:lo][::-1], words[q:lo + q][::-1])
        done = (q, hi - 1)
        length = hi - lo + q
        if length >= max(least, 2 * q):
            smallest[lo, length] = min(q, smallest.get((lo, length), q))
    return sorted((lo, length, q) for (lo, length), q in smallest.items())


def together(texts: pd.Series) -> Iterator[list[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]]:
    """Texts with their words' starts, ends and hashes, in groups of about ``WORDS_TOGETHER`` words."""
    held, size = [], 0
    for data in texts:
        data = data or b""
        held.append((data, *word_hashes(data)))
        size += len(held[-1][1])
        if size > WORDS_TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def runs_of_each(words: list[np.ndarray], least: int) -> list[list[tuple[int, int, int]]]:
    """The runs of several texts, found in one pass over all their words."""
    # A word that no text holds stands between two texts, another one each time.
    joined = np.concatenate([np.append(w, np.uint64(k)) for k, w in enumerate(words)])
    named = np.unique(joined, return_inverse=True)[1].astype(np.int64)
    ends = np.cumsum([len(w) + 1 for w in words])
    out: list[list[tuple[int, int, int]]] = [[] for _ in words]
    for start, length, period in runs(named, least):
        k = int(np.searchsorted(ends, start, "right"))
        out[k].append((start - (int(ends[k - 1]) if k else 0), length, period))
    return out


def collapsed(data: bytes, starts: np.ndarray, ends: np.ndarray, found: list[tuple[int, int, int]]) -> bytes:
    """The words that stay when each run keeps only its first period, joined by one space."""
    edge = np.zeros(len(starts) + 1, np.int64)
    for start, length, period in found:
        edge[start + period] += 1
        edge[start + length] -= 1
    stay = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
    return b" ".join(data[a:b] for a, b in zip(starts[stay].tolist(), ends[stay].tolist()))


def collapse(text: Column, least: int = LEAST) -> Column:
    """``runs`` (start, length and period of each, in words) and ``text`` without their repeated periods.

    A word is any stretch without ASCII white space. A null text has no runs and stays
    null; an empty one stays empty. Kept words are joined by one space.
    """
    @F.pandas_udf(f"struct<runs: array<{RUN}>, text: string>")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for group in together(texts):
            for (data, starts, ends, _), found in zip(group, runs_of_each([g[3] for g in group], least)):
                rows.append(([dict(zip(("start", "length", "period"), r)) for r in found],
                             collapsed(data, starts, ends, found).decode()))
        out = pd.DataFrame(rows, columns=["runs", "text"])
        return out.assign(text=out["text"].where(texts.notna().to_numpy(), None))
    return run(text.cast("binary"))


def run_digests(least: int = LEAST):
    """Number of runs, the longest one and digests of all runs and of the collapsed text."""
    @F.pandas_udf("n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
                  "runs_sha256 string, collapsed_sha256 string")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for group in together(texts):
            for (data, starts, ends, _), found in zip(group, runs_of_each([g[3] for g in group], least)):
                start, length, period = min(found, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
                listed = "".join(f"{a},{b},{q}\n" for a, b, q in found).encode()
                rows.append((len(found), start, length, period, length and 1000 * length // period,
                             hashlib.sha256(listed).hexdigest(),
                             hashlib.sha256(collapsed(data, starts, ends, found)).hexdigest()))
        columns = ["n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
        return pd.DataFrame(rows, columns=columns).astype({c: "Int64" for c in columns[:5]})
    return run


def summarize_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``; others are ignored) its runs in figures.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of
    periods) of the longest run, the first and shortest-period one among equals, null if
    there is none; and SHA-256 digests of the list of runs and of the collapsed text. A
    null text counts as empty. Rows that share an id are summed up one by one.
    """
    return docs.select("doc_id", run_digests(least)(F.col("text").cast("binary")).alias("_r")).select("doc_id", "_r.*")
