import base64
import hashlib
import os
import random

import pytest
import tiktoken

from feederlake.llm.byte_pairs import PIECES, decode_tokens, encode, encode_texts, token_digests

RANK_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANK_FILE), reason="TOKENIZER_DIR names no vocabulary folder")


@pytest.fixture(scope="module")
def ranks():
    with open(RANK_FILE, "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("whole", pat_str=PIECES, mergeable_ranks=table, special_tokens={})


def test_cut_texts_give_the_tokens_of_whole_ones(ranks, library):
    random.seed(5)
    parts = ["a", "b'", "'s", " ", "  ", "\n", "9", "é", " x", " ", "　", "語", "!", "\t", "\x1c", "\U0001f600"]
    for _ in range(200):
        text = "".join(random.choice(parts) * random.choice([1, 1, 1, 5000]) for _ in range(random.randrange(1, 60)))
        assert encode(text, ranks, long_text=20) == library.encode_ordinary(text)


def test_very_long_runs_of_white_space(ranks, library):
    spaces = " " * 2_000_000
    assert library.decode(encode(spaces + "x" + spaces, ranks)) == spaces + "x" + spaces
    assert encode(spaces + "x", ranks)[-1:] == library.encode_ordinary(" x")


def test_round_trip_keeps_rows_and_columns(spark, documents, library):
    rows = [(1, "Ångström's  9\n", None, "a"), (1, "Ångström's  9\n", None, "a"), (2, None, "en", None), (None, "", None, None)]
    docs = documents(rows).withColumnRenamed("source", "tokens")  # replaced by the result
    encoded = encode_texts(docs, RANK_FILE)
    assert encoded.columns == docs.columns
    back = decode_tokens(encoded, RANK_FILE).collect()
    assert sorted(bytes(row.decoded).decode() for row in back) == sorted(row[1] or "" for row in rows)
    assert {tuple(row.tokens) for row in back} == {tuple(library.encode_ordinary(row[1] or "")) for row in rows}
    # Half of a character's tokens decode to half of its bytes.
    halves = spark.createDataFrame([(library.encode_ordinary("\U0001f9ff")[:1],)], "tokens array<int>")
    assert "\U0001f9ff".encode().startswith(bytes(decode_tokens(halves, RANK_FILE).first().decoded))


def test_digests(documents, library):
    row, = token_digests(documents([(7, "two words", None, None)]), RANK_FILE).collect()
    ids = library.encode_ordinary("two words")
    assert row == (7, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                   hashlib.sha256(b"two words").hexdigest())
    assert token_digests(documents([]), RANK_FILE).count() == 0
