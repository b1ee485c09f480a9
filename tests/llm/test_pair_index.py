import random

from pairvote.llm import pair_index as P
from pairvote.llm.tokens import read_tokenizer, tokenizer_file


def test_tokens_are_those_of_the_tokenizer(monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    draw = random.Random(5)
    texts = ["", "aaaaaaa" * 9, "one <|endoftext|> two<|endoftext|>", "  x \n\n y\x1c\x85  ", "ไทยภาษา" * 40, "北京 'll '", " " * 70 + "b", "word " * 500]
    texts += ["".join(draw.choice("ab A1'\n\té漢<|>endoftx ") for _ in range(draw.randrange(60))) for _ in range(500)]
    wanted = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoder = P.PieceEncoder(read_tokenizer(tokenizer_file()))
    assert [tokens.tolist() for tokens in encoder.encode(texts)] == wanted
    # Long texts go in parts, and pieces are forgotten and learned again, with the same tokens.
    monkeypatch.setattr(P, "PIECES_PER_STEP", 7)
    monkeypatch.setattr(P, "TOKENS_KEPT", 50)
    assert [tokens.tolist() for tokens in encoder.encode(texts)] == wanted


def test_texts_survive_the_round_trip(spark, odd_docs, no_docs):
    decoded = P.decode(P.encode(odd_docs)).collect()
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(((r.doc_id, r.decoded) for r in decoded), key=key) == sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()), key=key)
    assert P.decode(P.encode(no_docs)).count() == 0


def test_odd_tokens_are_decoded(spark):
    rows = [(1, None), (2, []), (3, [-4, 50256, 10**6]), (4, [187])]
    decoded = {r.id: r.decoded for r in P.decode(spark.createDataFrame(rows, "id int, tokens array<int>")).collect()}
    assert decoded[1] == decoded[2] == "" and decoded[3] == "<|endoftext|>"
    assert len(decoded[4]) == 1
