"""Token ids compared with those of a plain merge of bytes and of an installed tokenizer, and read back as the same texts."""

import os
import random

import pytest
import tiktoken

from thermofeed.llm.byte_pairs import SPLIT_PATTERN, Encoder, Vocabulary, decode_tokens, encode_texts, read_ranks


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


def reference(vocabulary):
    return tiktoken.Encoding("plain", pat_str=vocabulary.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})


def ids(packed):
    return memoryview(packed).cast("I").tolist()


def test_random_texts(vocabulary):
    rnd, encoder, plain = random.Random(1), Encoder(vocabulary), reference(vocabulary)
    texts = ["", "a" * 30_000, " " * 9999 + "x", "ab" * 9000 + "é" * 5000, "<|endoftext|> it's WE'RE\r\n\t\x00 　x", "👩‍👩‍👧 ９９ ½"]
    for letters in ("ab", "aeinrst", "aaaab ", " \n\t", "éüßaen", "0123456789 ", "abcdefghijklmnopqrstuvwxyzéñ ", "日本語中文", "=-_*", "".join(map(chr, range(1, 0x800)))):
        texts += ["".join(rnd.choices(letters, k=n)) for n in (1, 3, 8, 20, 60, 300) for _ in range(40)]
    for text in texts:
        assert ids(encoder.encode(text)) == plain.encode_ordinary(text), text[:99]


def test_small_made_up_vocabularies():
    rnd, usable = random.Random(2), 0
    while usable < 60:
        # Tokens learned by joining random earlier ones, so that many cuts of a text are possible.
        ranks = {bytes([b]): b for b in range(256)}
        pool = [b"a", b"b", b"c"]
        while len(pool) < 14:
            token = rnd.choice(pool) + rnd.choice(pool)
            if token not in ranks:
                ranks[token] = len(ranks)
                pool.append(token)
        try:
            vocabulary = Vocabulary(ranks, r"[^ ]+| ")
        except ValueError:  # an order that learning by merges cannot give
            continue
        usable += 1
        encoder, plain = Encoder(vocabulary), reference(vocabulary)
        for _ in range(60):
            text = "".join(rnd.choices("abc", k=rnd.randrange(1, 25)))
            assert ids(encoder.encode(text)) == plain.encode_ordinary(text), (ranks, text)


def test_unusable_vocabularies():
    single = {bytes([b]): b for b in range(256)}
    for ranks in ({b"a": 0}, {k: v + 1 for k, v in single.items()} | {b"ab": 0}):
        with pytest.raises(ValueError):
            Vocabulary(ranks)


def test_documents_round_trip(spark, vocabulary):
    texts = [None, "", "the same", "the same", "Größe 日本 x" * 40_000, "a퟿\U0010ffff"]
    docs = spark.createDataFrame([(i % 5, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, tokens string, content string")
    plain = reference(vocabulary)
    rows = decode_tokens(encode_texts(docs, vocabulary), vocabulary).collect()
    assert sorted((r.doc_id, ids(r.tokens), bytes(r.content)) for r in rows) == sorted(
        (i % 5, plain.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts))
    assert decode_tokens(encode_texts(docs.limit(0), vocabulary), vocabulary).collect() == []
