import struct

import pytest

from pairvote.llm import packing, token_rollup as R
from pairvote.llm.tokens import encoder, packed, read_tokenizer, tokenizer_file

TEXTS = ["", " ", "Hello  world\n\n it's 3rd <|endoftext|> of\tJune<|endoftext|>", "naïve café … 北京  x", "a" * 3000, " lead and trail "]


def test_ids_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    encode = encoder(read_tokenizer(tokenizer_file()))
    for text in TEXTS:
        assert list(encode(text)) == tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_join_to_the_documents(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = packing.pack(docs, longest=64).collect()
    encode = encoder(read_tokenizer(tokenizer_file()))
    for k, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert b"".join(p.tokens for p in pieces) == packed(encode(text)) + struct.pack("<I", 1)
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:j]) for j in range(len(pieces))]
        assert all(p.length & (p.length - 1) == 0 and p.length <= 64 and len(p.tokens) == 4 * p.length for p in pieces)
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert {r.doc_id for r in packing.pack(odd_docs).collect()} == {r.doc_id for r in odd_docs.collect()}
    assert packing.pack(no_docs).count() == 0
    with pytest.raises(ValueError):
        packing.pack(docs, longest=100)


def test_totals_follow_inserts_revisions_and_deletes(spark, odd_docs, tmp_path):
    store = str(tmp_path / "store")
    R.create_store(spark, store)
    counts = R.count_tokens(odd_docs)
    assert R.totals(spark, store).count() == 0
    assert R.commit(store, "first", R.inserted(counts))
    assert not R.commit(store, "first", R.inserted(counts))
    total = lambda: {(r.source, r.lang): (r.documents, r.tokens) for r in R.totals(spark, store).collect()}
    before = total()
    assert sum(n for n, _ in before.values()) == odd_docs.count() and (None, None) in before
    old = spark.createDataFrame([(1, "a", "en", "byte_bpe_50k", 10)], counts.schema)
    new = spark.createDataFrame([(1, "a", "fr", "byte_bpe_50k", 12)], counts.schema)
    R.commit(store, "second", R.revised(old, new))
    assert total()[("a", "fr")] == (1, 12) and total()[("a", "en")] == (before[("a", "en")][0] - 1, before[("a", "en")][1] - 10)
    R.commit(store, "third", R.deleted(new))
    assert ("a", "fr") not in total()
