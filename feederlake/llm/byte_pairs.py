"""Encode texts as byte-level BPE tokens, and decode tokens to the bytes they stand for.

The vocabulary is a rank file: one base64 token and its rank per line.  The
driver reads it and hands it to the tasks, so executors need no copy.

A text is cut into pieces by a pattern, and byte pairs merge within a piece
only.  The pattern engine backtracks over a run of white space, so one very long
run would exhaust its stack.  Long texts are therefore cut beforehand where no
piece can cross: in front of white space that follows something else.  Within a
long run of white space, all but its last character is one piece (the last one
may belong to the next word), and that piece is merged without the pattern.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 1 << 16

# The characters with the Unicode property White_Space, as the pattern's \s has them.
_SPACE = r"\t-\r \x85\xa0  -     　"
_LONG_RUN = re.compile(f"[{_SPACE}]{{4096,}}")
_BREAK = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")


def encode_texts(documents: DataFrame, rank_file: str, name: str = "tokens") -> DataFrame:
    """The documents with the token ids of their ``text`` in the column ``name`` (array of int).

    A null text counts as empty and has no tokens; no special tokens are added
    or recognised.  All other columns and repeated rows stay as they are; an
    input column called ``name`` is replaced.
    """
    return documents.withColumn(name, _encoder(_broadcast(documents.sparkSession, rank_file))("text"))


def decode_tokens(rows: DataFrame, rank_file: str, tokens: str = "tokens", name: str = "decoded") -> DataFrame:
    """The rows with the bytes that their ``tokens`` stand for in the column ``name``.

    Bytes are given as they are: a cut in the middle of a character, as when a
    text is split into token blocks, loses nothing.
    """
    return rows.withColumn(name, _decoder(_broadcast(rows.sparkSession, rank_file))(tokens))


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, and SHA-256 digests of its ids and of their decoded bytes.

    ``ids_sha256`` is taken over the decimal ids joined by commas.
    """
    encoded = encode_texts(documents.select("doc_id", "text"), rank_file).drop("text")
    return decode_tokens(encoded, rank_file).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(_joined("tokens").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def _joined(ids: str) -> Column:
    return F.array_join(F.col(ids).cast("array<string>"), ",")


def _broadcast(spark: SparkSession, rank_file: str) -> Broadcast:
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = PIECES) -> tiktoken.Encoding:
    """The tokenizer for the contents of a rank file."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def encode(text: str, ranks: bytes, long_text: int = LONG_TEXT) -> list[int]:
    """The token ids of one text of any length."""
    if len(text) <= long_text:
        return encoding(ranks).encode_ordinary(text)
    ids, at = [], 0
    for run in _LONG_RUN.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        for part in _parts(text, at, run.start(), long_text):
            ids += encoding(ranks).encode_ordinary(part)
        ids += encoding(ranks, r"(?s).+").encode_ordinary(text[run.start():end])
        at = end
    for part in _parts(text, at, len(text), long_text):
        ids += encoding(ranks).encode_ordinary(part)
    return ids


def _parts(text: str, start: int, end: int, length: int) -> Iterator[str]:
    """text[start:end] in parts of at least ``length`` characters that no piece crosses."""
    while start < end:
        cut = _BREAK.search(text, min(start + length, end), end)
        stop = cut.start() if cut else end
        yield text[start:stop]
        start = stop


def _encoder(ranks: Broadcast):
    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        offsets, ids = [0], []
        for text in texts:
            ids.append(pa.array(encode(text.as_py() or "", ranks.value), pa.int32()))
            offsets.append(offsets[-1] + len(ids[-1]))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.concat_arrays(ids or [pa.array([], pa.int32())]))

    return tokens.asNondeterministic()  # or Spark encodes once for every use of the column


def _decoder(ranks: Broadcast):
    @F.arrow_udf("binary")
    def decoded(tokens: pa.Array) -> pa.Array:
        tokenizer, ids, offsets = encoding(ranks.value), tokens.values.to_numpy(), tokens.offsets.to_pylist()
        return pa.array([tokenizer.decode_bytes(ids[start:end].tolist()) for start, end in zip(offsets, offsets[1:])],
                        pa.binary())

    return decoded
