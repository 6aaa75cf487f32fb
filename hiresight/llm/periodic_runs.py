"""Find stretches of words that repeat with a short period, and drop the repeats.

A suffix automaton of the words has a state for every class of phrases that
end at the same places; its suffix links form a tree.  A link-cut tree keeps
the last place where each phrase ended: every word in turn is accessed, which
recolours the path from its state to the root, segment by segment.  A segment
tells how far back its phrases ended before.  If that is no further than they
are long, the phrase stands twice in a row, and the segment's full length
shows where the run began.

Most text does not repeat.  A run of 24 words and three periods has at least
nine phrases of eight words in a row that stand in it twice, so only the
surroundings of such places go to the automaton.  No run is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hiresight.llm.batches import by_bytes

LEAST_WORDS = 24
LEAST_PERIODS = 3
GRAM_STEPS = (1, 2, 4)
GRAM_WORDS = 8
#: Neighbouring repeated phrases that every run has: two thirds of its words, less the last phrase.
LEAST_REPEATS = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS - GRAM_WORDS + 1


class SuffixAutomaton:
    """States with the ``length`` of their longest phrase and a suffix ``link``; ``ends[i]`` is the state of the first i + 1 words."""

    def __init__(self, words: list):
        self.length, self.link, following, self.ends = [0], [-1], [{}], []
        length, link, last = self.length, self.link, 0
        for word in words:
            new = len(length)
            length.append(length[last] + 1)
            link.append(0)
            following.append({})
            at, last = last, new
            while at >= 0 and word not in following[at]:
                following[at][word] = new
                at = link[at]
            if at >= 0:
                known = following[at][word]
                if length[known] > length[at] + 1:  # only its shorter phrases end here too
                    shorter = len(length)
                    length.append(length[at] + 1)
                    link.append(link[known])
                    following.append(following[known].copy())
                    link[known] = shorter
                    while at >= 0 and following[at].get(word) == known:
                        following[at][word] = shorter
                        at = link[at]
                    known = shorter
                link[new] = known
            self.ends.append(new)


class PathColours:
    """A link-cut tree whose preferred paths have one colour each, the time of their last access.

    Every path is a splay tree ordered by depth, and its colour is kept at the
    splay tree's root.  -1 stands for no node, and for paths not yet accessed.
    """

    def __init__(self, parent: list[int]):
        self.up = [*parent, -1]  # the parent in the splay tree, or that of the whole path for its root
        self.left, self.right, self.colour = [-1] * len(self.up), [-1] * len(self.up), [-1] * len(self.up)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        y = up[x]
        z = up[y]
        if left[y] == x:
            b = left[y] = right[x]
            right[x] = y
        else:
            b = right[y] = left[x]
            left[x] = y
        if b >= 0:
            up[b] = y
        if z >= 0:
            if left[z] == y:
                left[z] = x
            elif right[z] == y:
                right[z] = x
        up[y], up[x] = x, z

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, left, right, rotate = self.up, self.left, self.right, self._rotate
        while (y := up[x]) >= 0 and (left[y] == x or right[y] == x):
            z = up[y]
            if z >= 0 and (left[z] == y or right[z] == y):
                self.colour[x] = self.colour[z]
                rotate(y if (left[z] == y) == (left[y] == x) else x)
            else:
                self.colour[x] = self.colour[y]
            rotate(x)

    def access(self, node: int, time: int) -> list[tuple[int, int]]:
        """Give the path from ``node`` to the root the colour ``time``.

        Returns (deepest node on the path, colour) of the segments that it was made of, from ``node`` upwards.
        """
        segments, below, x = [], -1, node
        while x >= 0:
            self._splay(x)
            segments.append((x, self.colour[x]))
            if (rest := self.right[x]) >= 0:
                self.colour[rest] = self.colour[x]
            self.right[x] = below
            below, x = x, self.up[x]
        self._splay(node)
        self.colour[node] = time
        return segments


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A run is as long as its words, ``period`` apart, are equal; it has its
    smallest period, 24 words and three periods at least.
    """
    automaton = SuffixAutomaton(words)
    length, paths, runs = automaton.length, PathColours(automaton.link), []
    for i, state in enumerate(automaton.ends):
        segments = paths.access(state, i)
        for (node, last), (shorter, _) in zip(segments, [*segments[1:], (0, i)]):
            period, common = i - last, length[node]
            # Phrases of just this length ended ``period`` words before, and no later: they are no power of a shorter one.
            if last >= 0 and length[shorter] < period <= common and (i + 1 == len(words) or words[i + 1] != words[i + 1 - period]):
                if common + period >= max(LEAST_WORDS, LEAST_PERIODS * period):
                    runs.append((i - period - common + 1, common + period, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repeated_stretches(words: pa.ListArray) -> Iterator[tuple[int, int, int]]:
    """(text, start, stop) of the stretches of words that may hold runs; every run lies within one of them."""
    coded = words.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.uint64)
    sizes = np.diff(words.offsets.to_numpy())
    first = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(sizes)), sizes)
    if len(coded) < LEAST_WORDS:
        return
    mixed = (coded + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    for step in GRAM_STEPS:
        mixed = mixed[:-step] * np.uint64(0xBF58476D1CE4E5B9) + mixed[step:]
        mixed ^= mixed >> np.uint64(31)
    inside = np.flatnonzero(text[:len(mixed)] == text[GRAM_WORDS - 1:])
    grams = mixed[inside] + text[inside].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    order = np.argsort(grams, kind="stable")
    again = order[1:][grams[order[1:]] == grams[order[:-1]]]  # phrases that stood before; equal hashes of others do no harm
    repeated = np.zeros(len(coded) + 2, dtype=np.int8)
    repeated[inside[again] + 1] = 1
    change = np.diff(repeated)
    start, stop = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    start, stop = start[stop - start >= LEAST_REPEATS], stop[stop - start >= LEAST_REPEATS]
    # The first period of a run has no repeated phrases; it is at most half as long as the rest.
    of = text[start]
    low = np.maximum(start - (stop - start + GRAM_WORDS - 1) // (LEAST_PERIODS - 1), first[of])
    high = stop + GRAM_WORDS - 1
    joined: list[list[int]] = []
    for t, a, b in sorted(zip(of.tolist(), (low - first[of]).tolist(), (high - first[of]).tolist())):
        if joined and joined[-1][0] == t and a < joined[-1][2]:
            joined[-1][2] = max(b, joined[-1][2])
        else:
            joined.append([t, a, b])
    yield from map(tuple, joined)


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, less those behind the first period of a run."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``runs`` and ``collapsed``.

    ``runs`` lists start, length and period, in words from 0, by start and
    period; ``collapsed`` is the text with one period of each run.  Words are
    parted by ASCII white space.  Null, empty and blank texts have no runs and
    collapse to the empty text.  Rows keep their number; other columns are
    left out.  A task holds one stretch of repeated words at a time, at about
    a kilobyte for each word of it.
    """
    run = pa.struct([(x, pa.int64()) for x in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, 1):
                texts = pc.fill_null(part.column(1).cast(pa.string()), "")
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
                split = [text.as_py().encode().split() for text in texts]
                for t, start, stop in repeated_stretches(pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))):
                    runs[t] += [(start + s, n, p) for s, n, p in find_runs(split[t][start:stop])]
                flat = [dict(zip(("start", "length", "period"), r)) for found in runs for r in found]
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(np.cumsum([0, *map(len, runs)]).astype(np.int32), pa.array(flat, run)),
                                       pa.array([without_repeats(w, r).decode() for w, r in zip(split, runs)], pa.string())],
                                      names=[id_column, "runs", "collapsed"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        collapse, f"`{id_column}` {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
