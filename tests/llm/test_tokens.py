"""Ids by cached words against the tokenizer's ids of whole texts, and a round trip through token files."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from dialtone.llm.packing import pack_documents, plan_sequences
from dialtone.llm.token_files import TokenFile, read_token_files, write_token_files
from dialtone.llm.tokens import WordEncoder, default_tokenizer, read_definition
from dialtone.session import fresh_folder

TEXTS = [None, "", " \n", "It's HIS, they'LL 'sing' 42²½ ÀÉÎ ß naïve!! a.b@c.de", "<|endoftext|> x<|startoftext|>y <|", "été İstanbul ΣΑΣ ΟΔΟΣ",
         "日本語 テキスト x y\x1cz\x85", "µ ª º × ÷ ­ soft", "w" * 5000, "don't''s 'd'm"]


@cache
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def plain_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_whole_texts():
    rng = random.Random(4)
    letters = "abcXYZ'’.,!<|>#09 éÉüßñÿŸœ\t\n-_stdm"
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(letters, k=60)) for _ in range(500)]
    got = WordEncoder(read_definition(default_tokenizer())).encode([t.encode() for t in texts])
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == plain_ids(text)


def test_runs_are_encoded_once_whatever_stands_around_them():
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcXYZ'.,!<>#09 éÉüßñÿ\t\n-_stdm", k=60)) for _ in range(500)]
    encoder = WordEncoder(read_definition(default_tokenizer()))
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == plain_ids(text)
    encoder = WordEncoder(read_definition(default_tokenizer()))
    encoder.encode(["Cat, cat! CAT. cat cat's".encode()])
    assert set(encoder._known) == {"cat", ",", "!", ".", "'s"}


def test_files_return_what_was_written(spark):
    rows = [(i % 9 if i else None, t) for i, t in enumerate(TEXTS)]
    files, dictionary = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), fresh_folder(spark, "ids"), default_tokenizer())
    got = read_token_files(spark, files, dictionary).orderBy("start").collect()
    want = Counter((i, len(plain_ids(t)) + 1, zlib.crc32(np.array(plain_ids(t) + [1], "<u4").tobytes())) for i, t in rows)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert TokenFile(files[0][0], dictionary).ids(0)[-1] == 1


def test_packing_is_gapless_and_close_to_the_bound(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["word"] * rng.randrange(0, 120))) for i in range(300)] + [(7, None), (None, "x")]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), default_tokenizer(), capacity=64).collect()
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.05 * sum(ends.values()) / 64 + 2
    assert sum(r.length for r in packed) == sum(len((t or "").split()) + 1 for _, t in rows)


def test_a_large_plan_holds_every_piece():
    rng = np.random.default_rng(1)
    counts = Counter(rng.integers(1, 257, 60_000).tolist())
    plan, placed = plan_sequences(dict(counts), 256), Counter()
    for found, n in plan:
        assert found.total() and sum(x * k for x, k in found.items()) <= 256
        placed.update({x: k * n for x, k in found.items()})
    assert placed == counts and sum(n for _, n in plan) <= 1.02 * sum(x * k for x, k in counts.items()) / 256


def test_empty_table_packs_to_nothing(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0
