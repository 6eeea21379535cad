"""Token counts against the public tokenizer library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from convoy.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "a", "Hello   WORLD's 12345!!", "İstanbul ΣΟΣ éé", "x" * 5000, "ab" * 3000,
       "<|startoftext|>it's <|endoftext|><|endoftext|>", "tab\tnew\nline\x1c\x85\xa0end", "\U0001f600你好 ١½",
       "don't We'LL I'M '' '", "�\x00\x01"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_counts_equal_the_library(library):
    count = token_counts.counter(token_counts.read_vocabulary(PATH))
    rng = random.Random(5)
    letters = "aeinrst  '.,!1éßΣ你\n"
    made = ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(2000)]
    for text in [x or "" for x in ODD] + made:
        assert count(text) == len(library.encode(text, add_special_tokens=False).ids), text[:80]


def test_every_row_is_counted(spark, library):
    rows = [(i % 9, t, "x") for i, t in enumerate(ODD)] + [(None, "one", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = token_counts.count_tokens(docs, PATH, limit=10).collect()
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 10)
            for i, t, _ in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert token_counts.count_tokens(docs.limit(0), PATH).count() == 0
