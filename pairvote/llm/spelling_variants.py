"""Grouping spelling variants: words one edit apart, found among their permuterm rotations.

A word's end is marked and the word is turned, so that each place in it comes to stand at the end
of one rotation. Two words that differ by a replaced character then agree in a whole rotation but
for its last character, and a word that lacks a character of another is a rotation of the other
without its last character. So all near words of a word stand together when the rotations are
sorted, each under the prefix that skips one place. A group holds at most one word for every
character that can stand at that place, however large the vocabulary is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pairvote.llm.tables import text_or_empty
from pairvote.operators.pairs import total_before
from pairvote.session import materialize

#: Runs of basic and Latin-1 letters, with the signs that stand among the latter.
RUN_PATTERN = r"[A-Za-zÀ-ÿ]+"
#: Marks the end of a word in its rotations.
END = "$"
#: Longer words are turned in blocks of this many characters, beside a digest of their other parts.
BLOCK = 64


def lower_ascii(run: Column) -> Column:
    """``run`` with A-Z in lower case and all other characters as they are."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Translating goes through every character; most runs have none outside ASCII to protect.
    return F.when(F.octet_length(run) == F.length(run), F.lower(run)).otherwise(F.translate(run, capitals, capitals.lower()))


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, run): every run of letters of every whole text, in lower case; a null text has none."""
    runs = F.explode(F.regexp_extract_all(text_or_empty(), F.lit(RUN_PATTERN), 0))
    return docs.select("doc_id", runs.alias("run")).select("doc_id", lower_ascii(F.col("run")).alias("run"))


def count_words(runs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n): the runs of at least ``shortest`` characters that occur ``least`` times or more."""
    counted = runs.where(F.length("run") >= shortest).groupBy(F.col("run").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= least)


def rotations(words: DataFrame, skipped: int) -> DataFrame:
    """(rotation, id, n, kind): the rotations of ``words(id, word, n)``, whole (``skipped`` 0) or without their last character (1).

    ``kind`` is 0 for whole rotations. Of the others it is 2, but 1 where the skipped character
    equals the one before it: leaving out either gives the same word, which must count once.
    """
    size, start, place = F.length("word"), F.col("start"), F.col("place")
    blocks = words.select("*", F.explode(F.sequence(F.lit(0), size, F.lit(BLOCK))).alias("start")).select(
        "id", "n", F.substring("word", start + 1, F.lit(BLOCK + skipped)).alias("block"),
        F.when(start > 0, F.substring("word", start, F.lit(1))).alias("previous"),
        F.when((start > 0) | (size > BLOCK + skipped), F.sha2(F.concat(F.substring("word", F.lit(1), start), F.lit(END), F.substring("word", start + BLOCK + skipped + 1, size)), 256))
        .otherwise("").alias("others"),
    )
    places = F.sequence(F.lit(0), F.least(F.length("block") - skipped, F.lit(BLOCK - 1)))
    turned = blocks.where(F.length("block") >= skipped).select("*", F.explode(places).alias("place"))
    rotation = F.concat("others", F.substring("block", place + 1 + skipped, F.lit(BLOCK)), F.lit(END), F.substring("block", F.lit(1), place))
    if not skipped:
        return turned.select(rotation.alias("rotation"), "id", "n", F.lit(0).alias("kind"))
    before = F.when(place > 0, F.substring("block", place, F.lit(1))).otherwise(F.col("previous"))
    again = before.eqNullSafe(F.substring("block", place + 1, F.lit(1)))
    return turned.where(place < F.length("block")).select(rotation.alias("rotation"), "id", "n", F.when(again, 1).otherwise(2).alias("kind"))


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best): how many near words each of ``words(id, word, n)`` has, and the most frequent one as (less, id).

    ``less`` is its count, negated; of equally frequent ones the smallest id is taken. Words
    without near words have no row.
    """
    member = F.struct((-F.col("n")).alias("less"), "id", "kind")
    groups = rotations(words, 0).unionByName(rotations(words, 1)).groupBy("rotation").agg(F.array_sort(F.collect_list(member)).alias("members"))

    def found(word: Column) -> Column:
        # Two words that skip a place differ there; a whole one only goes with those that lack nothing else.
        near = F.filter("members", lambda other: (other["id"] != word["id"]) & (other["kind"] + word["kind"] >= 2))
        return F.struct(word["id"].alias("id"), F.size(near).alias("found"), F.get(F.transform(near, lambda other: F.struct(other["less"], other["id"])), F.lit(0)).alias("best"))

    links = groups.where(F.size("members") > 1).select(F.inline(F.transform("members", found))).where("found > 0")
    return links.groupBy("id").agg(F.sum("found").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(id, form, root): where the steps of ``forms(id, form)``, which must not run in circles, end.

    Every round doubles the steps that a word has taken.
    """
    roots = materialize(forms.select("id", "form", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while roots.where("moved").limit(1).count():
        then = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(then, "root", "left").select(
            "id", "form", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved"),
        ), "word-roots")
    return roots.drop("moved")


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words(word, n)``, distinct words with their counts.

    Words are near if one inserted, deleted or replaced character tells them apart. A word's form
    is its most frequent near word (the first in code-point order of several) if that occurs
    ``times`` as often at least, 2 or more; ``root`` is where following forms ends, the word itself
    if it has none. Null words are left out. An empty table gives no rows, and other columns are ignored.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")
    known = words.where(F.isnotnull("word")).select("word", F.col("n").cast("long").alias("n"))
    # Numbers in code-point order stand for the words, which may be long.
    known = materialize(total_before(known, [F.col("word")], F.lit(1), "id").select("word", "n", F.col("id").cast("long").alias("id")), "words")
    near = materialize(near_words(known), "near-words")
    chosen = -F.col("best.less") >= times * F.col("n")
    forms = known.join(near, "id").where(chosen).select("id", F.col("best.id").alias("form"))
    name = lambda column: known.select(F.col("id").alias(f"{column}_id"), F.col("word").alias(column), F.col("n").alias(f"{column}_n"))
    steps = last_forms(forms).withColumnsRenamed({"form": "form_id", "root": "root_id"}).join(name("form"), "form_id").join(name("root"), "root_id")
    return known.join(near.select("id", "n_near"), "id", "left").join(steps.select("id", "form", "root", "form_n"), "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
    )
