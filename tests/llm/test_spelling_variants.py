import random

import pytest

from pairvote.llm import spelling_variants as V


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def brute_force(words):
    """Forms and roots by comparing all pairs."""
    around = {word: [other for other in words if near(word, other)] for word in words}
    form = {word: min(found, key=lambda other: (-words[other], other)) for word, found in around.items() if found}
    form = {word: best for word, best in form.items() if words[best] >= 2 * words[word]}
    rows = {}
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows[word] = (form.get(word), root, n, len(around[word]), words.get(form.get(word)))
    return rows


def test_groups_match_brute_force(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(1, 6))): draw.randrange(1, 60) for _ in range(150)}
    for length in (63, 64, 65, 66, 128, 129, 200):  # around the ends of blocks
        base = "".join(draw.choice("ab") for _ in range(length))
        words[base] = 50
        for _ in range(8):
            k = draw.randrange(length)
            words[base[:k] + draw.choice(["", "c" + base[k], "c"]) + base[k + 1 :]] = draw.randrange(1, 99)
    rows = V.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(rows) == len(words)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == brute_force(words)


def test_words_of_odd_documents(spark, odd_docs, no_docs):
    counted = {r.word: r.n for r in V.count_words(V.letter_runs(odd_docs)).collect()}
    assert counted["quick"] == 4 and counted["fuchs"] == 8001 and "the" not in counted and "schnelle" not in counted
    assert V.group_variants(V.count_words(V.letter_runs(no_docs))).count() == 0


def test_only_ascii_letters_are_lowered(spark):
    docs = spark.createDataFrame([(1, "ÉTÉ Abc×ÿ xŒY"), (2, None)], "doc_id int, text string")
    assert [r.run for r in V.letter_runs(docs).collect()] == ["ÉtÉ", "abc×ÿ", "x", "y"]


def test_odd_word_tables(spark):
    words = spark.createDataFrame([("house", 9, "x"), ("hause", 2, "y"), (None, 5, "z")], "word string, n int, form string")
    assert {r.word: r.form for r in V.group_variants(words).collect()} == {"house": None, "hause": "house"}
    with pytest.raises(ValueError):
        V.group_variants(words, times=1)
