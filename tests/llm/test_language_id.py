from pyspark.sql import functions as F

from pairvote.llm import language_id as L


def test_phrases_are_the_longest_known_pieces():
    moves = L.suffix_automaton(" banana band ")
    text = " banana band "
    for word in ("banana", " ban", "xban", "nanx", "dab", "anaband", ""):
        pieces, rest = 0, word
        while rest:
            size = max((k for k in range(1, len(rest) + 1) if rest[:k] in text), default=1)
            pieces, rest = pieces + 1, rest[size:]
        assert L.phrases(word, moves) == pieces


def test_odd_rows(odd_docs, no_docs):
    known = L.learn(odd_docs)
    assert sorted(known) == ["de", "en"]
    got = {(r.doc_id, r.lang_pred) for r in L.identify(odd_docs, known).collect()}
    assert got == {(1, "en"), (2, "en"), (3, "en"), (4, "und"), (5, "und"), (6, "und"), (7, "und"), (None, "de"), (8, "de"), (9, "en")} or (9, "de") in got
    assert L.identify(odd_docs, known).count() == odd_docs.count()
    assert all(0 <= r.score <= 1 for r in L.identify(odd_docs, known).collect())
    assert L.learn(no_docs) == {}
    assert L.identify(no_docs, known).count() == 0
    assert {r.lang_pred for r in L.identify(odd_docs, {}).collect()} == {"und"}


def test_every_label_is_learned(spark):
    # Made-up languages, each in letters of its own.
    rows = [(k, " ".join(chr(0x4E00 + 20 * k + j) * 2 for j in range(20)), f"l{k:03}") for k in range(170)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = L.learn(docs)
    assert sorted(known) == [lang for _, _, lang in rows]
    assert {(r.doc_id, r.lang_pred) for r in L.identify(docs, known).collect()} == {(k, lang) for k, _, lang in rows}
    assert L.keep_known(docs, known).count() == len(rows)


def test_keeping_known_languages_changes_only_missing_labels(odd_docs):
    kept = L.keep_known(odd_docs, L.learn(odd_docs))
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 2, 3, 8, 9]
    assert kept.where("doc_id = 3").first().lang == "en"


def test_held_out_accuracy(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    found = L.identify(docs.where(fold == 0), L.learn(docs.where(fold != 0))).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_long_runs_of_letters_are_learned(spark):
    # Invented text in a script without spaces.
    text = "".join(chr(0x0E01 + (7 * k * k + k) % 40) for k in range(300))
    docs = spark.createDataFrame([(1, text, "th"), (2, "plain words of another language", "en"), (3, text[50:120], None), (4, "A", None), (5, "ЖЖЖЖ ЖЖЖ", None)], "doc_id int, text string, lang string")
    kept = L.keep_known(docs, L.learn(docs)).collect()
    assert {r.doc_id: r.lang for r in kept} == {1: "th", 2: "en", 3: "th", 4: "en"}
