"""Language identification by cross-parsing: how few known phrases does a text fall into?

A language is known by its most frequent words in labelled text. A suffix automaton over
them finds the longest piece of a word that occurs anywhere in that language. Cutting each
word greedily into such longest pieces gives a phrase count per language. A phrase costs the
logarithm of the known text's length (the bits that point into it), and the language with
the lowest cost wins.

Phrases end where words end, so a word's counts depend on the word alone. Each task remembers
them until it ends, so that later work in the same Python process has the memory to itself.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window as W, functions as F
from pyspark.sql.functions import pandas_udf

from pairvote.llm.tables import freeing, unused_name

#: The answer for texts without letters.
UNDETERMINED = "und"

#: Longer runs of letters, as in scripts without spaces, are learned in pieces of this length.
LONGEST_LEARNED = 40

#: A parser starts afresh beyond so many remembered words or letters.
MOST_WORDS, MOST_LETTERS = 400_000, 20_000_000


def learn(labelled: DataFrame, texts: int = 300, words: int = 6000) -> dict[str, str]:
    """Known text per language from labelled rows (text, lang).

    Every label is learned. The sample of each is bounded: the ``texts`` different texts with
    the smallest hashes, and of those the ``words`` most frequent words.
    Null labels and null texts teach nothing.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", F.xxhash64("text").alias("pick"))
    picks = (
        rows.select("lang", "pick").distinct()
        .withColumn("place", F.row_number().over(W.partitionBy("lang").orderBy("pick")))
        .where(F.col("place") <= texts).select("lang", "pick")
    )
    spoken = (
        rows.join(F.broadcast(picks), ["lang", "pick"])  # at most ``texts`` rows per label
        .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")).alias("word"))
        .withColumn("word", F.explode(F.regexp_extract_all(F.regexp_replace("word", r"\p{M}+", ""), F.lit(rf".{{1,{LONGEST_LEARNED}}}"), 0)))
    )
    ranked = spoken.groupBy("lang", "word").count().withColumn(
        "place", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("count"), "word"))
    )
    known = ranked.where(F.col("place") <= words).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    return {row.lang: " " + " ".join(w.word for w in row.words) + " " for row in known.collect()}


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the suffix automaton of ``text``: from state 0, exactly its substrings can be read."""
    moves, link, length, last = [{}], [-1], [0], 0
    for letter in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and letter not in moves[state]:
            moves[state][letter] = new
            state = link[state]
        if state >= 0:
            target = moves[state][letter]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                twin = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and moves[state].get(letter) == target:
                    moves[state][letter] = twin
                    state = link[state]
                link[target] = link[new] = twin
        last = new
    return moves


def phrases(word: str, moves: list[dict[str, int]]) -> int:
    """Number of longest known pieces that ``word`` falls into; an unknown letter is a piece of its own."""
    count = state = 0
    for letter in word:
        step = moves[state].get(letter)
        if step is None and state:
            count += 1
            step = moves[0].get(letter)
        count += step is None
        state = step or 0
    return count + (state > 0)


class Parser(dict):
    """Places of words in ``table``, which has each word's length, with its ends, and its phrases per language."""

    def __init__(self, known: tuple[tuple[str, str], ...]):
        super().__init__()
        self.automata = [suffix_automaton(text) for _, text in known]
        self.bits = np.array([math.log2(len(text)) for _, text in known])
        self.table = array("i")
        self.letters = 0

    def __missing__(self, word: str) -> int:
        letters = word if word.isalpha() else "".join(filter(str.isalpha, word))
        bounded = f" {letters} "
        place = self[word] = len(self)
        self.letters += len(word)
        self.table.append(len(bounded) if letters else 0)
        self.table.extend([phrases(bounded, moves) if letters else 0 for moves in self.automata])
        return place

    def counts(self, text: str) -> np.ndarray:
        """Letters and word ends of the whole text, then its phrases per language."""
        words = text.lower().replace(".", " ").replace(",", " ").split()
        if len(self) + len(words) > MOST_WORDS or self.letters > MOST_LETTERS:
            self.clear()
            self.table, self.letters = array("i"), 0
        places = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return np.frombuffer(self.table, np.int32).reshape(-1, len(self.automata) + 1)[places].sum(axis=0, dtype=np.int64)


def language(known: dict[str, str]):
    """A function of a text column that gives (lang_pred, score, phrase_letters); see :func:`identify`."""
    names = sorted(known)
    model = tuple((name, known[name]) for name in names)

    def judge(parse: Parser, text: str | None) -> tuple[str, float, float]:
        letters, *counts = parse.counts(text) if names and text else [0]
        if not letters:
            return UNDETERMINED, 0.0, 0.0
        costs = np.array(counts) * parse.bits
        best = int(costs.argmin())
        second = np.delete(costs, best).min() if len(costs) > 1 else math.inf
        return names[best], float(1 - costs[best] / second), float(letters / counts[best])

    def judge_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parse = Parser(model)
        for texts in batches:
            yield pd.DataFrame([judge(parse, text) for text in texts], columns=["lang_pred", "score", "phrase_letters"])

    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return freeing(judge_all)(batches)

    # Spark would repeat a deterministic function in every filter and column that uses its result.
    return pandas_udf(judged, "lang_pred string, score double, phrase_letters double").asNondeterministic()


def identify(docs: DataFrame, known: dict[str, str]) -> DataFrame:
    """(doc_id, lang_pred, score, phrase_letters) for every row, from its whole text.

    ``score`` is 0 when two languages fit equally well and nears 1 as the second falls
    behind; with a single known language it is 1. ``phrase_letters`` is the mean length of
    the winner's phrases, both ends of a word included: near 1 when the text is in none of the known languages. A null text,
    one without letters, and any text when no language is known give 'und' with score 0.
    Equal costs go to the first language in code-point order. Repeated rows and null ids get
    rows of their own; columns other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select("doc_id", language(known)("text").alias("found")).select("doc_id", "found.*")


def keep_known(docs: DataFrame, known: dict[str, str], least_letters: float = 1.3) -> DataFrame:
    """The documents that are in a known language, with all their columns; a missing ``lang`` is filled in.

    Dropped are texts that are 'und' and those whose phrases are shorter than ``least_letters``
    on average, which no known language explains.
    """
    found = unused_name(docs, "found")
    judged = docs.withColumn(found, language(known)("text"))
    kept = judged.where((F.col(f"{found}.lang_pred") != UNDETERMINED) & (F.col(f"{found}.phrase_letters") >= least_letters))
    return kept.withColumn("lang", F.coalesce("lang", f"{found}.lang_pred")).select(*docs.columns)
