"""Byte-level encoding against the tiktoken library, on made-up texts."""

import base64
import os
import random

import pytest
import tiktoken

from tempora.llm.byte_bpe import byte_token_digests, decode_bytes, encode_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    with open(ranks, "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    """Contractions, runs of spaces, several scripts, one long word, every plane of Unicode; null and empty."""
    draw = random.Random(8)
    letters = "abrevsltmdRE''''  \n\t\r 　12é٣漢!?.-\U0001f600\x1c\x85\0"
    out = ["".join(draw.choices(letters, k=draw.randint(0, 25))) for _ in range(3000)]
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    out += ["a".join(map(chr, points[i : i + 4096])) for i in range(0, len(points), 4096)]
    return [*out, None, "", "'", "x" * 200_000, " " * 3000, "it's we'll they've I'd 's's'll", "<|endoftext|>", out[0]]


def test_ids_equal_the_library_and_decode(spark, ranks, library, texts):
    docs = spark.createDataFrame([(i, t, "x", [1]) for i, t in enumerate(texts)], "doc_id int, text string, data string, token_ids array<int>")
    rows = decode_bytes(encode_bytes(docs, ranks), ranks)
    assert rows.columns == ["doc_id", "text", "data", "token_ids", "token_ends", "decoded"]
    for row in rows.collect():
        raw = (row.text or "").encode()
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == raw and row.data == "x"
        cut = len(row.token_ids) // 2
        if cut:
            assert library.decode_bytes(row.token_ids[:cut]) == raw[: row.token_ends[cut - 1]]


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert byte_token_digests(docs, ranks).count() == 0
