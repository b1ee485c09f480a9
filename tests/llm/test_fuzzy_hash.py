import random

from pyspark.sql import functions as F

from pairvote.llm.fuzzy_hash import fingerprint, fingerprint_text, likeness


def test_edits_stay_near_and_other_texts_far(spark):
    draw = random.Random(1)
    text = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(800))
    one, other = text(), text()
    rows = [(one, one), (one, one[:2000] + "changed" + one[2010:]), (one, other), (one, ""), ("", ""), (one, None), (one, one[: len(one) // 2])]
    near = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(likeness(fingerprint("a"), fingerprint("b"))).collect()]
    assert near[0] == near[4] == 1 and near[1] > 0.85 and near[2] < 0.3 and near[3] == near[5] == 0 and 0.3 < near[6] < 0.9


def test_signatures_are_bounded():
    for text in ("", "a", "ab" * 100_000, "word " * 9, "\U0001f600é" * 500):
        size, fine, coarse = fingerprint_text(text).split(":")
        assert len(fine) <= 65 and len(coarse) <= len(fine) and int(size) >= 0


def test_odd_rows(odd_docs, no_docs):
    prints = odd_docs.select("doc_id", fingerprint("text").alias("print"))
    assert prints.where(F.col("doc_id").isin(4, 5)).select("print").distinct().collect()[0][0] == "0::"
    assert prints.where("doc_id = 2").distinct().count() == 1
    assert no_docs.select(fingerprint("text")).count() == 0
