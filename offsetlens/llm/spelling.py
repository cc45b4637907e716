"""Spelling variants: words that one edit turns into a much more frequent word.

All words of the corpus form a vocabulary with counts.  Two words are near if one replaced, inserted
or deleted character makes them equal.  Near words are found by composing finite-state machines:
the minimal acceptor of the vocabulary, a transducer that makes exactly one edit, and the acceptor
again.  A path through the composition spells a pair of near words.

The composition is cut by its initial states, so that no task needs the whole vocabulary.  Up to
its edit, a path reads the same characters on both sides, and after it the same ones again.  So a
pair whose edit lies in a window of positions shares all characters before and after the window.
Words with the same surroundings are one group: the task starts where the characters before the
window lead, and composes the acceptors of what the window holds.  Each word stands in two
windows, the halves of its length, once as the shorter and once as the longer word of a
pair; windows of crowded groups are halved again.  The edit of a pair is taken to be at its first
differing character, so exactly one group finds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offsetlens.llm.small_groups import in_small_groups, whole_groups
from offsetlens.storage import materialize

#: Words that a task composes at a time, unless their window is a single position.
GROUP = 10_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each word of each text: runs of Latin letters, A-Z lower-cased.

    Letters are A-Z, a-z and the characters from U+00C0 to U+00FF.  Null texts have none.
    """
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select("doc_id", F.explode(words).alias("word"))


class Acceptors:
    """Minimal acceptors of word lists, which share their states.

    A state is whether a word may end there, its arcs as ``{character: (state, words before)}``, and how
    many words it accepts; the words before an arc number the words of a list in order.
    """

    def __init__(self) -> None:
        self.states: list[tuple[bool, dict[str, tuple[int, int]], int]] = []
        self.known: dict[tuple, int] = {}

    def _state(self, ends: bool, arcs: list[tuple[str, int]]) -> int:
        state = (ends, *arcs)
        if state not in self.known:
            numbered, count = {}, int(ends)
            for character, target in arcs:
                numbered[character] = (target, count)
                count += self.states[target][2]
            self.known[state] = len(self.states)
            self.states.append((ends, numbered, count))
        return self.known[state]

    def add(self, words: list[str]) -> int:
        """The initial state of the acceptor of ``words``, which are sorted and distinct."""
        open_states: list[tuple[list[bool], list[tuple[str, int]]]] = [([False], [])]
        last = ""

        def close(depth: int) -> None:
            while len(open_states) > depth + 1:
                (ends,), arcs = open_states.pop()
                open_states[-1][1].append((last[len(open_states) - 1], self._state(ends, arcs)))

        for word in words:
            same = next((i for i, (x, y) in enumerate(zip(last, word)) if x != y), min(len(last), len(word)))
            close(same)
            open_states += [([False], []) for _ in word[same:]]
            open_states[-1][0][0] = True
            last = word
        close(0)
        (ends,), arcs = open_states[0]
        return self._state(ends, arcs)

    def shared(self, p: int, q: int, i: int, j: int, but: str | None = None) -> Iterator[tuple[int, int]]:
        """Numbers, from ``i`` and ``j``, of the words that states ``p`` and ``q`` both accept and that begin with no ``but``."""
        waiting = [(p, q, i, j)]
        while waiting:
            p, q, i, j = waiting.pop()
            (p_ends, p_arcs, _), (q_ends, q_arcs, _) = self.states[p], self.states[q]
            if p_ends and q_ends:
                yield i, j
            for character, (target, before) in q_arcs.items():
                if character in p_arcs and character != but:
                    waiting.append((p_arcs[character][0], target, i + p_arcs[character][1], j + before))
            but = None

    def replaced(self, a: int, positions: int) -> Iterator[tuple[int, int]]:
        """Numbers of the words from ``a`` that differ in one character, among the first ``positions``."""
        waiting = [(a, 0, 0)]
        while waiting:
            p, i, depth = waiting.pop()
            arcs = list(self.states[p][1].values())
            for (one, before_one), (other, before_other) in combinations(arcs, 2):
                yield from self.shared(one, other, i + before_one, i + before_other)
            if depth + 1 < positions:
                waiting += [(target, i + before, depth + 1) for target, before in arcs]

    def inserted(self, a: int, b: int, positions: int) -> Iterator[tuple[int, int]]:
        """Numbers of words from ``a`` and ``b`` where the second has one more character, first seen in ``positions``."""
        waiting = [(a, b, 0, 0, 0)]
        while waiting:
            p, q, i, j, depth = waiting.pop()
            p_arcs, q_arcs = self.states[p][1], self.states[q][1]
            for character, (target, before) in q_arcs.items():
                yield from self.shared(p, target, i, j + before, but=character)
                if character in p_arcs and depth + 1 < positions:
                    same, skipped = p_arcs[character]
                    waiting.append((same, target, i + skipped, j + before, depth + 1))


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each group: how many words there are near, and the most frequent one of them."""
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])
    for table, begins in whole_groups(batches, ["surroundings"]):
        names = ("longer", "within", "word", "n", "low", "high")
        rows = list(zip(*(table.column(c).to_pylist() for c in names), strict=True))
        near: dict[str, tuple[int, int, str]] = {}
        for i, j in pairwise(begins):
            group = sorted(rows[i:j])
            split = sum(not row[0] for row in group)
            if not split:
                continue
            shorter, longer, positions = group[:split], group[split:], group[0][5] - group[0][4]
            machines = Acceptors()
            a, b = (machines.add([row[1] for row in part]) for part in (shorter, longer))
            pairs = [(shorter[x], shorter[y]) for x, y in machines.replaced(a, positions)]
            pairs += [(shorter[x], longer[y]) for x, y in machines.inserted(a, b, positions)]
            for x, y in pairs:
                for (_, _, word, *_), (_, _, other, n, *_) in ((x, y), (y, x)):
                    count, least, form = near.get(word, (0, 0, ""))
                    near[word] = (count + 1, *min((least, form), (-n, other)))
        columns = zip(*((word, count, form, -least) for word, (count, least, form) in near.items()), strict=True)
        if near:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _halved(rows: DataFrame) -> DataFrame:
    """Each word in both halves of its window, with the characters around it as key."""
    middle = F.expr("int((low + high + 1) / 2)")
    windows = F.array(
        F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high"))
    )
    halves = rows.select("word", "n", "size", "longer", F.explode(windows).alias("window"))
    width = F.col("window.high") - F.col("window.low") + F.col("longer").cast("int")
    before = F.substring("word", F.lit(1), F.col("window.low"))
    after = F.substring("word", F.col("window.low") + width + 1, F.length("word"))
    return halves.select(
        "word", "n", "size", "longer", "window.low", "window.high",
        F.concat_ws(" ", "size", "window.low", "window.high", F.concat(before, after)).alias("surroundings"),
        F.substring("word", F.col("window.low") + 1, width).alias("within"),
    )


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word when forms are followed; each round doubles the steps taken."""
    ends = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        following = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(ends.join(following, "root", "left").select("word", "root", "next"))
        ends = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            return ends


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word of the vocabulary.

    ``words`` has one row for each occurrence of a ``word``.  Those with ``least_length`` characters that
    occur ``least_count`` times are the vocabulary; ``n`` counts them.  ``n_near`` is how many near
    words a word has.  Its ``form`` is the most frequent of them (of several, the first by
    character codes) if that occurs at least twice as often, ``form_n`` times; otherwise both are null.
    ``root`` is the word that following forms leads to, or the word itself.  Null words do not
    count, and other columns are not read.
    """
    vocabulary = materialize(
        words.where(F.length("word") >= least_length)
        .groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count)
    )
    length = F.length("word")
    roles = F.array(
        F.struct(length.alias("size"), F.lit(False).alias("longer")),
        F.struct((length - 1).alias("size"), F.lit(True).alias("longer")),
    )
    whole = vocabulary.select("word", "n", F.explode(roles).alias("role")).select(
        "word", "n", "role.*", F.lit(0).alias("low"), (F.col("role.size") + 1).alias("high")
    )
    crowded = (F.col("members") > GROUP) & (F.col("high") - F.col("low") > 1)
    near = (
        in_small_groups(_halved(whole), ["surroundings"], crowded, _halved)
        .mapInArrow(_near_words, "word string, n_near long, form string, form_n long")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
        .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))
    )
    frequent = F.col("form_n") >= 2 * F.col("n")
    found = materialize(
        vocabulary.join(near, "word", "left").select(
            "word", F.when(frequent, F.col("form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("form_n")).alias("form_n"),
        )
    )
    return found.join(_last_forms(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
