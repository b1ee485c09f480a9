import random

from pairvote.llm import source_mix as M


def test_targets_fill_up_by_weight(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 400), (None, 500)], "source string, size long")
    got = {r.source: round(r.target, 6) for r in M.source_targets(sizes).collect()}
    # 3000 words: a stops at 200; c at 800; b and null share 2000 as 1 to 3, so null stops at 1000.
    assert got == {"a": 200, "b": 1000, "c": 800, None: 1000}


def test_taken_words_come_near_the_targets(spark):
    draw = random.Random(2)
    rows = [(k, " w" * draw.randrange(400), draw.choice("abcde")) for k in range(600)]
    sizes, pieces = M.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = M.words_taken(sizes, pieces).toPandas()
    assert (found["taken"] <= 2 * found["size"]).all() and found["size"].tolist().count(0) == sum(not t for _, t, _ in rows)
    source = {k: name for k, _, name in rows}
    for _, part in found.groupby(found["doc_id"].map(source)):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) < 0.03 * part["target"].iloc[0]
    # Any stretch of the mix is close to the weights as well.
    head = pieces.where("slot < 300").groupBy().sum("words").first()[0]
    assert abs(head - 300 * 128) < 0.05 * 300 * 128


def test_small_sources_reach_their_targets(spark):
    sizes = [("large", 1_000_000), *((f"small{k}", 20) for k in range(12)), *((f"two blocks{k}", 140) for k in range(12)), ("thirty", 30)]
    targets = M.source_targets(spark.createDataFrame(sizes, "source string, size long"))
    slots = M.schedule(targets).toPandas()
    taken = slots.groupby("place")["words"].sum()
    assert all(abs(taken.get(r.place, 0) - r.target) < 1 for r in targets.collect())
    assert slots["slot"].is_unique and slots["slot"].max() < 1.02 * len(slots)


def test_odd_rows(odd_docs, no_docs):
    sizes, pieces = M.mix(odd_docs)
    found = M.words_taken(sizes, pieces).collect()
    assert len(found) == odd_docs.count()
    assert all(r.taken == 0 for r in found if r.size == 0)
    assert M.repeat_documents(odd_docs).columns == odd_docs.columns
    assert M.words_taken(*M.mix(no_docs)).count() == 0 == M.repeat_documents(no_docs).count()
