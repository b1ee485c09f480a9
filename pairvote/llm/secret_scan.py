"""Finding secrets in texts: known forms by pattern, unknown ones by how random they look.

Every long run of key characters that no pattern has claimed is a candidate. Its smallest
fitting encoding (hexadecimal, base32, letters, letters and digits, base64) says which
characters a random key would draw evenly. Three tests then look at it: chi-squared for even
use of the alphabet, the number of runs above and below the alphabet's middle, and the
correlation of neighbouring characters. A candidate is reported if none of them rules out
randomness and an ordinary word is too unlikely to look like it: words keep to letters or digits
and to one case for a while, and some letters rarely follow others.

How unlike a word a key is depends on its length, and a corpus has very many words. So false discoveries are controlled over the whole table, for each class of
lengths by itself. Only built-in functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from pairvote.llm.tables import numbered, text_or_empty
from pairvote.session import materialize

#: Known forms: kind, pattern, and the least length of a group of it. Kinds are listed in the order in which spans with one start are given.
KNOWN_FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)

#: The kind given to spans that are found by their randomness.
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

#: Encodings from the smallest alphabet up: pattern of the whole candidate, alphabet in order.
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = (
    ("^[0-9a-f]+$", DIGITS + LOWER[:6]), ("^[0-9A-F]+$", DIGITS + UPPER[:6]), ("^[a-z]+$", LOWER), ("^[A-Z]+$", UPPER), ("^[A-Z2-7]+$", UPPER + DIGITS[2:8]),
    ("^[a-z0-9]+$", LOWER + DIGITS), ("^[A-Z0-9]+$", UPPER + DIGITS), ("^[A-Za-z]+$", UPPER + LOWER), ("^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
    ("^[A-Za-z0-9+/]+$", UPPER + LOWER + DIGITS + "+/"), ("^[A-Za-z0-9_-]+$", UPPER + LOWER + DIGITS + "-_"), ("^.+$", UPPER + LOWER + DIGITS + "+/-_"),
)

#: How rare each letter is after each other in ordinary words: row a, b, ... z for the letter before, in natural logarithms.
LETTER_PAIRS = (
    "43334535374232537232445546 24342455245244246334356636 25442552373344246332356647 24431445266344346333355657 34333345475332445222544356 34442245276344247333355647 35441543376343347233355655 25442555275444247343465646 34333435465331346322546564 "
    "24432545363444248434255757 34441445265343346423454647 25432555275244247433356637 23442555275434227434356647 35322425364444346432445656 44334445464332337233343556 25442454375254236233455647 44444455476354444333155756 25342445274434247333455647 "
    "35342453274344335432355647 25342453275444346233455646 33343446376232437222556566 24441455276444347434555646 24442453275443246234555567 34342354375434426432555436 34343445365333326322544534 25441455286444346443466544"
).split()

#: How often a digit, a small letter, a capital and a sign follow each of these in ordinary words, names and paths.
KINDS = (DIGITS, LOWER, UPPER, "+/-_")
KIND_PAIRS = ((0.88, 0.03, 0.03, 0.06), (0.01, 0.93, 0.03, 0.03), (0.02, 0.25, 0.70, 0.03), (0.20, 0.60, 0.15, 0.05))
SYMBOLS = "".join(KINDS)

SPAN = "array<struct<start:int,end:int,found:string>>"


def find_spans(text: Column, pattern: str) -> Column:
    """Start, end (exclusive, in code points) and text of all leftmost matches that don't overlap."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found")))).alias("spans"))

    pairs = F.zip_with(matches, F.split(text, pattern, -1), lambda found, gap: F.struct(found.alias("found"), gap.alias("gap")))
    located = F.aggregate(F.filter(pairs, lambda pair: pair["found"].isNotNull()), start, step, lambda state: state["spans"])
    return F.when(F.size(matches) == 0, F.array().cast(SPAN)).otherwise(located)


def spans_of_form(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans (start, order, kind, end) of one known form."""
    long_enough = F.filter(find_spans(text, pattern), lambda span: F.length(F.regexp_extract(span["found"], pattern, group)) >= least)
    return F.transform(long_enough, lambda span: F.struct(span["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), span["end"].alias("end")))


def known_spans(text: Column) -> Column:
    """Spans of all known forms, in order of start, then of the forms."""
    return F.array_sort(F.concat(*(spans_of_form(text, order, *form) for order, form in enumerate(KNOWN_FORMS))))


def lower_tail(z: Column) -> Column:
    """Chance of a standard normal value below ``z``, by a logistic approximation."""
    bounded = F.least(F.greatest(z, F.lit(-12.0)), F.lit(12.0))
    return 1 / (1 + F.exp(-1.5976 * bounded - 0.07056 * bounded * bounded * bounded))


def pair_chances() -> list[float]:
    """Logarithm of the chance of each of SYMBOLS after each of them in ordinary text, row by row."""
    chances = []
    for before in SYMBOLS:
        kind_before = next(k for k, symbols in enumerate(KINDS) if before in symbols)
        row = [math.exp(-int(rarity)) for rarity in LETTER_PAIRS[LOWER.index(before.lower())]] if before.isalpha() else [1.0] * len(LOWER)
        for kind, symbols in enumerate(KINDS):
            within = [share / sum(row) for share in row] if symbols.isalpha() else [1 / len(symbols)] * len(symbols)
            chances += [math.log(KIND_PAIRS[kind_before][kind] * share) for share in within]
    return chances


def test_randomness(candidates: DataFrame) -> DataFrame:
    """Adds to rows with ``found``: n, chance_random (the least of the three tests, times three) and chance_ordinary."""
    alphabet = F.coalesce(*(F.when(F.col("found").rlike(pattern), F.lit(letters)) for pattern, letters in ENCODINGS))
    sized = candidates.withColumns({"alphabet": alphabet, "letters": F.split("found", "")}).withColumns(
        {"n": F.size("letters").cast("double"), "k": F.length("alphabet").cast("double"), "places": F.expr("transform(letters, c -> double(instr(alphabet, c)))")}
    )
    # Under even use of the alphabet, places lie around the middle, on either side of it equally often.
    sums = sized.withColumns({
        "squares": F.expr("aggregate(array_distinct(letters), 0D, (s, c) -> s + pow(size(filter(letters, x -> x = c)), 2))"),
        "neighbours": F.expr("zip_with(slice(places, 1, size(places) - 1), slice(places, 2, size(places) - 1), (a, b) -> (a - (k + 1) / 2) * (b - (k + 1) / 2))"),
    }).withColumns({
        "chi": F.col("squares") * F.col("k") / F.col("n") - F.col("n"),
        "changes": F.expr("double(size(filter(neighbours, x -> x < 0)))"),
        "together": F.expr("aggregate(neighbours, 0D, (s, x) -> s + x)"),
    })
    # If a random key is r times as likely to be this candidate as ordinary text is, then ordinary text gets such a ratio with a chance of 1 / r at most.
    chances = F.split(F.lit(" ".join(f"{chance:.3f}" for chance in pair_chances())), " ").cast("array<double>")
    symbols = F.transform("letters", lambda letter: F.instr(F.lit(SYMBOLS), letter))
    after = F.zip_with(F.slice("symbols", 1, F.size("symbols") - 1), F.slice("symbols", 2, F.size("symbols") - 1), lambda a, b: F.element_at(chances, (a - 1) * len(SYMBOLS) + b))
    sums = sums.withColumn("symbols", symbols).withColumn("as_text", F.aggregate(after, F.lit(0.0), lambda total, chance: total + chance))
    n, k, steps = F.col("n"), F.col("k"), F.col("n") - 1
    uneven = lower_tail(-(F.col("chi") - (k - 1)) / F.sqrt(2 * (k - 1)))
    runs = 2 * lower_tail(-F.abs(2 * F.col("changes") - steps) / F.sqrt(steps))
    serial = 2 * lower_tail(-F.abs(F.col("together")) / (F.sqrt(steps) * (k * k - 1) / 12))
    ordinary = F.exp(F.greatest(F.least(F.col("as_text") + steps * F.log(k), F.lit(0.0)), F.lit(-600.0)))
    return sums.withColumns({"chance_random": 3 * F.least(uneven, runs, serial), "chance_ordinary": ordinary}).select(
        *candidates.columns, "n", "chance_random", "chance_ordinary"
    )


def discoveries(tested: DataFrame, false_share: float) -> DataFrame:
    """The rows whose chance_ordinary is small enough that at most ``false_share`` of them are expected to be ordinary.

    Benjamini-Hochberg within each doubling of lengths, over counts in steps of a tenth of a
    power of ten; at most a few thousand counts, whatever the corpus.
    """
    classed = tested.withColumns({"lengths": F.floor(F.log2("n")), "step": F.floor(-10 * F.log10("chance_ordinary"))})
    counts = classed.groupBy("lengths", "step").count()
    of_class = W.partitionBy("lengths")
    best = counts.withColumns({
        "as_small": F.sum("count").over(of_class.orderBy(F.desc("step"))), "all": F.sum("count").over(of_class),
    }).where(F.pow(F.lit(10.0), -F.col("step") / 10) <= false_share * F.col("as_small") / F.col("all")).groupBy("lengths").agg(F.min("step").alias("least_step"))
    return classed.join(F.broadcast(best), "lengths").where(F.col("step") >= F.col("least_step"))


def scan(docs: DataFrame, false_share: float = 0.001, least_chance: float = 0.001) -> DataFrame:
    """(doc_id, known, spans) for every row, from its whole text.

    ``known`` has the spans of the known forms, ``spans`` those and the random ones, both as
    (start, order, kind, end) in order of start, in code points with the end excluded. A
    candidate that touches a known span is left to it. Null and empty texts have no spans.
    Repeated rows and null ids keep rows of their own; columns other than ``doc_id`` and
    ``text`` are ignored; an empty table gives no rows.
    """
    text = F.col("text")
    touches = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    scanned = materialize(
        numbered(docs.select("doc_id", text_or_empty().alias("text")), "row").select("doc_id", "row", known_spans(text).alias("known"), find_spans(text, CANDIDATE).alias("long")).select(
            "doc_id", "row", "known", F.filter("long", lambda span: ~F.exists("known", lambda known: touches(span, known))).alias("long")
        ),
        "secret-candidates",
    )
    # Written before it is filtered: Spark would put the tests into the filter, and repeat them for every character.
    tested = materialize(test_randomness(scanned.select("row", F.inline("long"))).drop("found"), "tested-candidates").where(F.col("chance_random") >= least_chance)
    span = F.struct("start", F.lit(len(KNOWN_FORMS)).alias("order"), F.lit(RANDOM).alias("kind"), "end")
    found = discoveries(tested, false_share).groupBy("row").agg(F.collect_list(span).alias("random"))
    spans = F.when(F.isnull("random"), F.col("known")).otherwise(F.array_sort(F.concat("known", "random")))
    return scanned.join(found, "row", "left").select("doc_id", "known", spans.alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
