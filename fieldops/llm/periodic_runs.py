"""Periodic runs: stretches of text that repeat the same words over and over, found by a suffix automaton.

The automaton grows word by word. Its suffix links form a tree in which the path from the newest state to the root
holds all suffixes of the text so far. A link-cut forest cuts that path into segments of states that occurred last at
the same place. If a suffix at least d words long occurred last d words ago, the two copies touch: the text is
periodic there. Reaching from the start of the earlier copy to the newest word, that stretch can't grow to the left,
and while it lasts every further word reports it again.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.common import per_text

NONE = -1


class Automaton:
    """Suffix automaton of a growing word sequence with the last place of every state.

    States hold their first transition in flat arrays and further ones in `more`. `left`, `right` and `parent` are the
    splay trees of the link-cut forest: each holds, ordered by length, a path of states whose last place is the same.
    That place is kept at the tree's top.
    """

    def __init__(self, size: int):
        self.length, self.link, self.word, self.to = (array("i", [NONE]) * (2 * size + 1) for _ in range(4))
        self.left, self.right, self.parent, self.place = (array("i", [NONE]) * (2 * size + 1) for _ in range(4))
        self.more: dict[int, dict[int, int]] = {}
        self.length[0] = 0
        self.states, self.last, self.position = 1, 0, 0

    def append(self, word: int) -> list[tuple[int, int]]:
        """Add a word; `(distance, length)` of the suffixes that occurred before, longest of each place first.

        `distance` is how many words ago a suffix of `length` words ended the last time.
        """
        length, link, first, to, more = self.length, self.link, self.word, self.to, self.more
        new, state = self.states, self.last
        self.states += 1
        length[new] = length[state] + 1
        while state != NONE:
            if first[state] == word:
                target = to[state]
                break
            further = more.get(state)
            if further and word in further:
                target = further[word]
                break
            if first[state] == NONE:
                first[state], to[state] = word, new
            elif further:
                further[word] = new
            else:
                more[state] = {word: new}
            state = link[state]
        if state == NONE:
            link[new] = 0
        elif length[state] + 1 == length[target]:
            link[new] = target
        else:
            link[new] = self.split(state, word, target)
        self.parent[new] = link[new]
        self.last = new
        return self.recolour(new)

    def split(self, state: int, word: int, target: int) -> int:
        """A state for the shorter words of `target`, put between it and its link."""
        first, to, more = self.word, self.to, self.more
        clone = self.states
        self.states += 1
        self.length[clone] = self.length[state] + 1
        first[clone], to[clone] = first[target], to[target]
        if target in more:
            more[clone] = dict(more[target])
        self.link[clone] = self.link[target]
        self.link[target] = clone
        while state != NONE:
            if first[state] == word and to[state] == target:
                to[state] = clone
            elif state in more and more[state].get(word) == target:
                more[state][word] = clone
            else:
                break
            state = self.link[state]
        # Both have been at the same place so far, so the clone stands just above in the same tree.
        self.splay(target)
        above = self.left[target]
        self.left[clone], self.left[target], self.parent[clone] = above, clone, target
        if above != NONE:
            self.parent[above] = clone
        return clone

    def recolour(self, new: int) -> list[tuple[int, int]]:
        """Give the path from `new` to the root the newest place; what its segments had before."""
        left, right, parent, place, length = self.left, self.right, self.parent, self.place, self.length
        found, below, state, position = [], new, parent[new], self.position
        while state != NONE:
            self.splay(state)
            if length[state]:
                found.append((position - place[state], length[state]))
            cut = right[state]
            if cut != NONE:  # longer states that end elsewhere keep their place
                place[cut] = place[state]
            right[state], parent[below] = below, state
            below, state = state, parent[state]
        place[below] = position
        self.position = position + 1
        return found

    def splay(self, state: int) -> None:
        """Bring a state to the top of its tree."""
        left, right, parent = self.left, self.right, self.parent
        while (up := parent[state]) != NONE and (left[up] == state or right[up] == state):
            top = parent[up]
            if top != NONE and (left[top] == up or right[top] == up):
                self.rotate(up if (left[top] == up) == (left[up] == state) else state)
            self.rotate(state)

    def rotate(self, state: int) -> None:
        """Swap a state with the one above it in its tree, and take over the place it may hold."""
        left, right, parent = self.left, self.right, self.parent
        up = parent[state]
        top = parent[up]
        if left[up] == state:
            child = right[state]
            left[up], right[state] = child, up
        else:
            child = left[state]
            right[up], left[state] = child, up
        if child != NONE:
            parent[child] = up
        if top != NONE:
            if left[top] == up:
                left[top] = state
            elif right[top] == up:
                right[top] = state
        parent[up], parent[state] = state, top
        self.place[state] = self.place[up]


def runs_of(words: list[int]) -> Iterator[tuple[int, int, int]]:
    """`(start, length, period)` of every run of at least two periods: no neighbour extends it, no smaller period fits."""
    automaton, ends = Automaton(len(words)), {}
    for at, word in enumerate(words):
        for distance, length in automaton.append(word):
            if distance <= length:
                ends[at - distance - length + 1, distance] = at
    for (start, period), end in ends.items():
        yield start, end - start + 1, period


def repeating_parts(words: list[bytes], repeats: int) -> list[tuple[int, int]]:
    """`(start, end)` of parts that hold every run of at least `repeats` periods; most texts have none.

    Within such a run every word after the first period has occurred at most one period earlier. So for periods from
    p to below 2p only stretches matter in which, for (repeats - 1) * p words or more, each word last occurred
    less than 2p words before.
    """
    latest: dict[bytes, int] = {}
    steps = np.empty(len(words), np.int64)
    for at, word in enumerate(words):
        steps[at] = at - latest.get(word, -len(words))
        latest[word] = at
    parts, period = [], 1
    while period * repeats <= len(words):
        breaks = np.concatenate([[-1], np.flatnonzero(steps >= 2 * period), [len(words)]])
        for gap in np.flatnonzero(np.diff(breaks) > (repeats - 1) * period):
            parts.append((max(int(breaks[gap]) + 2 - 2 * period, 0), int(breaks[gap + 1])))
        period *= 2
    merged: list[tuple[int, int]] = []
    for start, end in sorted(parts):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def find_runs(words: list[bytes], repeats: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """`(start, length, period)` of all runs of at least `repeats` (two or more) periods and `least` words, in order."""
    found = []
    for first, end in repeating_parts(words, repeats):
        numbers: dict[bytes, int] = {}
        part = [numbers.setdefault(word, len(numbers)) for word in words[first:end]]
        found += [(first + start, length, period) for start, length, period in runs_of(part) if length >= max(least, repeats * period)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words outside runs and those of each run's first period, unless another run drops them."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[at] for at in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", repeats: int = 4, least: int = 6
) -> DataFrame:
    """Per document: id, `n_words`, its runs as arrays `starts`, `lengths` and `periods`, and the `collapsed` text.

    Words are split at ASCII white space and numbered from 0; they are the same if all their characters are. A run is
    a stretch of at least `repeats` periods (two or more) and `least` words that no neighbouring word extends, under
    its smallest period; runs are ordered by start, then period. `collapsed` holds, joined by single spaces, the words
    left when every run keeps only its first period. Null and empty texts have no words and no runs; repeated rows are
    reported each; an empty table gives an empty result. Other columns are ignored.
    """

    def scan(text: bytes) -> tuple:
        words = text.split()
        runs = find_runs(words, repeats, least)
        kept = b" ".join(collapse(words, runs) if runs else words).decode("utf-8", "replace")
        starts, lengths, periods = map(list, zip(*runs)) if runs else ([], [], [])
        return len(words), starts, lengths, periods, kept

    kinds = {"n_words": "bigint", "starts": "array<bigint>", "lengths": "array<bigint>", "periods": "array<bigint>", "collapsed": "string"}
    find = per_text(scan, **kinds)
    return docs.select(F.col(id_column), find(F.col(text_column)).alias("found")).select(id_column, "found.*")


def summarise_runs(found: DataFrame) -> DataFrame:
    """`periodic_runs` in short: `n_runs`, the longest run (ties: the first, then the smaller period), and digests.

    `exponent_milli` is how many thousandths of its period the longest run lasts; without runs its four columns are
    null. `runs_sha256` covers one line `start,length,period` per run, `collapsed_sha256` the collapsed text.
    """
    runs = F.transform(F.arrays_zip("starts", "lengths", "periods"), lambda r: F.struct(r.lengths.alias("length"), (-r.starts).alias("s"), (-r.periods).alias("p")))
    lines = F.transform(F.arrays_zip("starts", "lengths", "periods"), lambda r: F.concat(F.concat_ws(",", r.starts, r.lengths, r.periods), F.lit("\n")))
    short = found.withColumn("longest", F.array_max(runs)).withColumn("lines", F.array_join(lines, ""))
    return short.select(
        *[c for c in found.columns if c not in ("starts", "lengths", "periods", "collapsed")],
        F.size("starts").cast("bigint").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.expr("1000 * longest.length div -longest.p").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
