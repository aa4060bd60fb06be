"""Spelling variants: words one edit apart, by composing automata.

The vocabulary is an acceptor: an automaton whose paths spell its words,
minimised so that equal endings share their states. Composed with a
transducer that makes exactly one edit, and with the acceptor again, it
accepts the pairs of words that are one edit apart.

The composition is spread over the states in which it may start. Two words
with one edit between them agree in the first half of the shorter one or in
the rest of it. So words are grouped by a first half, the path to one state
from which the remaining letters are composed, and by a second half, where
letters are read backwards. Each pair is accepted in one group only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.storage import scratch, stored, table

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Result rows held before they are sent on.
HELD_ROWS = 20_000
PAIRS = "word string, n long, other string, other_n long"


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5, every: int = 199) -> DataFrame:
    """word and n: how often each word of the texts occurs.

    A word is a run of Latin letters with A-Z in lower case. One run in
    ``every``, chosen by a checksum of doc_id and run, loses one letter, which
    plants misspellings at a known rate. A null doc_id counts as an empty one;
    null texts have no words.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{least_length},}})"), F.lit(1)))
    mark = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")))
    at = (F.col("mark") % F.length("run")).cast("int")
    cut = F.concat(F.col("run").substr(F.lit(1), at), F.col("run").substr(at + 2, F.length("run")))
    return (
        docs.select("doc_id", run.alias("run"))
        .select("doc_id", F.translate("run", CAPITALS, CAPITALS.lower()).alias("run"))
        .select("run", mark.alias("mark"))
        .select(F.when(F.col("mark") % every == 0, cut).otherwise(F.col("run")).alias("word"))
        .where(F.length("word") >= least_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count)
    )


class Automaton:
    """Minimised acceptors that share their states: two states are one if the same endings follow them.

    ``arcs`` holds for each state its letters with the next state and the
    number of words that come before that arc's; so a path also counts out the
    place of its word in sorted order.
    """

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.size: list[int] = []
        self.shared: dict[tuple[int, int], bool] = {}

    def state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = (final, *arcs)
        if key not in self.known:
            self.known[key] = len(self.final)
            before, out = int(final), {}
            for letter, to in arcs:
                out[letter] = (to, before)
                before += self.size[to]
            self.final.append(final)
            self.arcs.append(out)
            self.size.append(before)
        return self.known[key]

    def accept(self, words: list[str]) -> int:
        """The first state of an acceptor of sorted, distinct ``words``."""
        # The path of the last word, whose states may still get arcs.
        path: list[tuple[bool, list]] = [(False, [])]
        last = ""

        def close(depth: int) -> None:
            while len(path) - 1 > depth:
                to = self.state(*path.pop())
                path[-1][1].append((last[len(path) - 1], to))

        for word in words:
            same = 0
            while same < min(len(last), len(word)) and last[same] == word[same]:
                same += 1
            close(same)
            path += [(False, []) for _ in word[same:]]
            path[-1] = (True, path[-1][1])
            last = word
        close(0)
        return self.state(*path[0])

    def meet(self, p: int, q: int) -> bool:
        """Whether some ending follows both states."""
        # Depth first on a list, as words can be longer than calls may nest.
        todo = [(p, q)]
        while todo:
            a, b = pair = todo[-1]
            if pair not in self.shared:
                if a == b or (self.final[a] and self.final[b]):
                    self.shared[pair] = True
                else:
                    other = self.arcs[b]
                    below = [(to, other[letter][0]) for letter, (to, _) in self.arcs[a].items() if letter in other]
                    unknown = [x for x in below if x not in self.shared]
                    if unknown and not any(self.shared.get(x) for x in below):
                        todo.append(unknown[0])
                        continue
                    self.shared[pair] = any(self.shared.get(x) for x in below)
            todo.pop()
        return self.shared[p, q]


def one_edit_pairs(left: list[str], right: list[str]) -> Iterator[tuple[int, int]]:
    """Places of the words of ``left`` and ``right`` that are one edit apart.

    The edit replaces a letter by a later one or adds a letter, so each pair
    comes once. Both lists are sorted and distinct, and right holds left.
    """
    machine = Automaton()
    arcs, final = machine.arcs, machine.final
    # A state of the composition: state and place in left, then in right, and the transducer's state: None before
    # the edit, then a letter that may not follow. An added letter before its like is the same as one after it.
    todo: list[tuple[int, int, int, int, str | None]] = [(machine.accept(left), 0, machine.accept(right), 0, None)]
    while todo:
        p, i, q, j, barred = todo.pop()
        mine, others = arcs[p], arcs[q]
        if barred is not None:
            if final[p] and final[q]:
                yield i, j
            for letter, (to, before) in mine.items():
                if letter != barred and letter in others:
                    other, skip = others[letter]
                    if machine.meet(to, other):
                        todo.append((to, i + before, other, j + skip, ""))
            continue
        for letter, (other, skip) in others.items():
            if machine.meet(p, other):
                todo.append((p, i, other, j + skip, letter))
            for kept, (to, before) in mine.items():
                if kept == letter:
                    todo.append((to, i + before, other, j + skip, None))
                elif kept < letter and machine.meet(to, other):
                    todo.append((to, i + before, other, j + skip, ""))


def _group_pairs(backwards: bool, length: int, half: str, rests: dict[str, int]) -> Iterator[tuple[str, int, str, int]]:
    """Both directions of every pair in the group of words that share ``half`` before or after ``rests``."""
    right = sorted(rests)
    left = [r for r in right if len(r) + len(half) == length]
    if not left or len(right) < 2:
        return
    for i, j in one_edit_pairs(left, right):
        a, b = left[i], right[j]
        x, y = (a[::-1] + half, b[::-1] + half) if backwards else (half + a, half + b)
        if backwards and x[: length // 2] == y[: length // 2]:
            continue  # The group of their first half has this pair.
        yield x, rests[a], y, rests[b]
        yield y, rests[b], x, rests[a]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sent(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.string(), pa.int64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "n", "other", "other_n"])

    key, rests, held = None, {}, []
    for batch in batches:
        for backwards, length, half, rest, n in zip(*(c.to_pylist() for c in batch.columns)):
            if (backwards, length, half) != key:
                if key:
                    held.extend(_group_pairs(*key, rests))
                key, rests = (backwards, length, half), {}
                if len(held) >= HELD_ROWS:
                    yield sent(held)
                    held = []
            rests[rest] = n
    if key:
        held.extend(_group_pairs(*key, rests))
    yield sent(held)


def near_words(words: DataFrame) -> DataFrame:
    """word, n, other and other_n for every two words that are one edit apart, in both directions.

    ``words`` holds distinct, non-empty words and their n. The edit inserts,
    deletes or replaces one code point.
    """
    size = F.length("word")
    # A pair is sought under the length of its shorter word.
    lengths = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).where("length > 0")
    half = F.floor(F.col("length") / 2).cast("int")
    rest = size - (F.col("length") - half)
    first = F.struct(
        F.lit(False).alias("backwards"), F.col("word").substr(F.lit(1), half).alias("half"),
        F.col("word").substr(half + 1, size).alias("rest"),
    )
    last = F.struct(
        F.lit(True).alias("backwards"), F.col("word").substr(rest + 1, size).alias("half"),
        F.reverse(F.col("word").substr(F.lit(1), rest)).alias("rest"),
    )
    key = ["backwards", "length", "half"]
    rows = lengths.select("length", "n", F.explode(F.array(first, last)).alias("at")).select(
        "at.backwards", "length", "at.half", "at.rest", "n"
    )
    return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(_pairs, PAIRS)


def spelling_groups(words: DataFrame, times: int = 5) -> DataFrame:
    """For each word its usual form, the root of its forms, and counts.

    Words are near if they are one edit apart. A word's form is its most
    frequent near word, ties to the first in code-point order, if that occurs
    at least ``times`` as often; else null. ``root`` follows the forms to the
    last and is the word itself without one. ``n_near`` counts near words, and
    ``form_n`` is how often the form occurs. ``words`` holds distinct words
    and their n; an empty table gives an empty result.
    """
    with scratch(words.sparkSession) as keep:
        words = keep(words.select("word", "n"), "words")
        best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("word")))
        near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
        fits = -F.col("best.less") >= F.col("n") * times
        near = keep(
            near.select(
                "word", "n_near", F.when(fits, F.col("best.word")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n")
            ),
            "near",
        )
        # Each round doubles the steps that a root lies ahead. Forms grow in frequency, so there is no circle.
        roots = keep(near.where("form is not null").select("word", F.col("form").alias("root")), "roots")
        while True:
            ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
            longer = keep(roots.join(ahead, "root", "left").select("word", "root", "ahead"), "roots")
            roots = longer.select("word", F.coalesce("ahead", "root").alias("root"))
            if not longer.where("ahead is not null").take(1):
                break
        return stored(
            words.join(near, "word", "left")
            .join(roots, "word", "left")
            .select(
                "word", "form", F.coalesce("root", "word").alias("root"), "n",
                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
            ),
            "spelling",
        )


def spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forms and roots of the words of all documents."""
    return spelling_groups(word_counts(table(spark, folder, "documents")))
