"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poststream.llm import tables

# The split pattern the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
# No match of the pattern runs from a letter or digit into white space, so a text can be cut there.
SAFE_CUT = re.compile(r"(?<=[^\W_])(?=[ \n])")
PIECE_CHARS = 1 << 15
# Runs this long overflow the stack of the pattern's look-ahead; \s here is Unicode white space.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default the 50k vocabulary in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte_pairs",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def pieces(text: str, size: int = PIECE_CHARS):
    """``text`` in parts of about ``size`` characters whose tokens together are those of the text."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def token_ids(coder: tiktoken.Encoding, text: str):
    """Ids of ``text`` in arrays, part by part.

    The pattern takes a blank run as one match, but leaves its last character to the word after
    it, so a very long run is encoded as that one piece without the pattern.
    """
    start = 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        for part in pieces(text[start : run.start()]):
            yield np.asarray(coder.encode_ordinary(part), "<u4")
        yield np.asarray(coder._encode_single_piece(text[run.start() : end]), "<u4")
        start = end
    for part in pieces(text[start:]):
        yield np.asarray(coder.encode_ordinary(part), "<u4")


def encode(text: Column | str, ranks: bytes) -> Column:
    """Token ids of a text as little-endian unsigned 32-bit integers, without special tokens.

    A null or empty text has no ids. Strings that look like special tokens are ordinary text.
    """

    @F.arrow_udf(T.BinaryType())
    def ids(texts: pa.Array) -> pa.Array:
        coder = encoding(ranks)
        packed = (b"".join(part.tobytes() for part in token_ids(coder, text or "")) for text in texts.to_pylist())
        return pa.array(packed, pa.binary())

    return ids(text)


def decode(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that packed token ids stand for; no UTF-8 is assumed. Null ids give no bytes."""

    @F.arrow_udf(T.BinaryType())
    def raw(packed: pa.Array) -> pa.Array:
        coder = encoding(ranks)
        return pa.array((coder.decode_bytes(np.frombuffer(x or b"", "<u4").tolist()) for x in packed.to_pylist()), pa.binary())

    return raw(ids)


def token_digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Per document its number of tokens and digests of the ids and of the bytes decoded from them."""
    return (
        documents.select("doc_id", encode("text", ranks).alias("ids"))
        .select("doc_id", "ids", decode("ids", ranks).alias("decoded"))
        .select(
            "doc_id",
            (F.length("ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document in the folder ``root``."""
    return token_digests(tables.read(spark, root, "documents", "doc_id", "text"), read_ranks())
