import random
import re

import pytest

from pairvote.llm import exact_dedup, jaccard_join as J


def test_exact_groups_of_odd_rows(odd_docs, no_docs):
    rows = exact_dedup.duplicate_groups(odd_docs, fan_in=2).collect()
    assert len(rows) == odd_docs.count()
    groups = {(r.doc_id, r.keep_id, r.group_size) for r in rows}
    assert groups == {(1, 1, 3), (2, 1, 3), (3, 3, 1), (4, 6, 3), (5, 6, 3), (6, 6, 3), (7, 7, 1), (None, None, 1), (8, 8, 1), (9, 9, 1)}
    assert sum(r.kept for r in rows) == len({r.text_sha256 for r in rows}) == 7
    kept = exact_dedup.drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 6, 7, 8, 9]
    assert exact_dedup.duplicate_groups(no_docs).count() == 0 == exact_dedup.drop_duplicates(no_docs).count()


def brute_force(rows, width, percent):
    """Shingle counts and smallest linked ids by comparing all pairs."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if at == old else at for at in label]
    smallest = {at: min(rows[k][0] for k in range(len(rows)) if label[k] == at) for at in set(label)}
    return {rows[k][0]: (len(sets[k]), smallest[label[k]]) for k in range(len(rows))}


@pytest.mark.parametrize("neighbours, square", [(3, 200), (1, 5)])
def test_near_groups_match_brute_force(spark, monkeypatch, neighbours, square):
    monkeypatch.setattr(J, "NEIGHBOURS", neighbours)
    monkeypatch.setattr(J, "SQUARE", square)
    draw = random.Random(3)
    bases = [[f"w{draw.randrange(10**6)}" for _ in range(70)] for _ in range(3)]
    rows = [(1000, None), (1001, ""), (1002, "two Words"), (1003, "TWO words\n"), (1004, " ")]
    for k in range(150):
        words = list(bases[k % 3])
        for _ in range(draw.choice([0, 1, 1, 2, 3])):
            words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
        rows.append((k, " ".join(words)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in J.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()}
    assert got == brute_force(rows, 4, 85)


@pytest.mark.parametrize("few", [2, 32])
def test_texts_that_share_only_a_phrase_are_not_compared_in_full(spark, monkeypatch, few):
    written = {}

    def kept(frame, name, write=J.materialize):
        written[name] = write(frame, name)
        return written[name]

    monkeypatch.setattr(J, "materialize", kept)
    monkeypatch.setattr(J, "NEIGHBOURS", 1)
    monkeypatch.setattr(J, "FEW", few, raising=False)
    # Made-up texts: six words in common, four of their own.
    texts = ["all of these share this line " + " ".join(f"w{i}x{k}" for k in range(4)) for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert J.similar_groups(docs, 1, 60).where("component_id <> doc_id").isEmpty()
    assert written["open-blocks"].count() >= 12 and written["shingle-sets"].count() < 6


@pytest.mark.parametrize("few", [0, 6])
def test_crowded_blocks_match_brute_force(spark, monkeypatch, few):
    for name, value in {"NEIGHBOURS": 1, "SQUARE": 5, "OUTLINE_SQUARE": 7, "FEW": few}.items():
        monkeypatch.setattr(J, name, value, raising=False)
    draw = random.Random(5)
    words = [f"w{k}" for k in range(24)]
    rows = [(k, " ".join(draw.sample(words, draw.randrange(14, 20)))) for k in range(120)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in J.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1, 85).collect()}
    assert got == brute_force(rows, 1, 85)


def test_near_groups_of_odd_rows(odd_docs, no_docs):
    kept = J.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9]
    assert J.drop_near_duplicates(no_docs).count() == 0


def test_counting_shingles_takes_few_jobs_however_many_partitions_there_are(spark):
    size, coalesced = "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"
    before = {name: spark.conf.get(name) for name in (size, coalesced)}
    texts = spark.createDataFrame([(k, f"text number {k}") for k in range(20)], "doc_id long, text string")
    spark.conf.set(size, "40")
    spark.conf.set(coalesced, "false")
    spark.sparkContext.setJobGroup("counting-shingles", "")
    try:
        assert J.count_shingles(texts, 2).any()
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("counting-shingles")) <= 3
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
