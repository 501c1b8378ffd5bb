import hashlib
import random
import sys
import unicodedata
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from closecast.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from closecast.llm.queries import BYTE_RANKS, bpe_round_trip
from closecast.llm.rank_queue import RankQueue
from closecast.llm.tables import vocabulary_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents,
    sample,
    with_conflicting_columns,
)
from tests.support import create_df, values


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(vocabulary_file(BYTE_RANKS))


def encode_with_reference(ranks, texts):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def test_rank_queue_pops_buckets_in_rank_order_across_levels():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 4096, 64, 63]), np.arange(5))
    first_rank, _ = queue.pop()
    queue.push(np.array([0, 4096]), np.array([5, 6]))
    remaining = [queue.pop() for _ in range(4)]
    assert first_rank == 63 and not queue
    assert [(rank, sorted(positions)) for rank, positions in remaining] == [
        (0, [5]),
        (64, [1, 3]),
        (4096, [2, 6]),
        (299_999, [0]),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.lists(st.text("abc ", max_size=60), min_size=1, max_size=4),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, texts):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert ByteBpe(ranks).encode_texts(
        pa.array(texts)
    ).to_pylist() == encode_with_reference(ranks, texts)


def test_pre_tokenization_matches_tiktoken_for_every_code_point(bpe):
    code_points = [
        point for point in range(sys.maxunicode + 1) if not 0xD800 <= point < 0xE000
    ]
    for plane in batched(code_points, 1 << 16):
        texts = [
            "".join(f"a{c}1{c}'s" for c in map(chr, chunk))
            for chunk in batched(plane, 256)
        ]
        assert bpe.encode_texts(pa.array(texts)).to_pylist() == encode_with_reference(
            bpe.ranks, texts
        )


def test_long_pre_tokens_and_all_scripts_match_tiktoken(bpe):
    rng = random.Random(1)
    characters = map(chr, range(0x20000))
    assigned = [
        char for char in characters if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    texts = ["a" * 20_001, " " * 9_999, "".join(rng.choices("etaoinshr", k=30_000))]
    texts += [
        "".join(assigned),
        " x1".join(assigned[:9000]),
        "".join(rng.sample(assigned, 9000)),
    ]
    assert bpe.encode_texts(pa.array(texts)).to_pylist() == encode_with_reference(
        bpe.ranks, texts
    )


def test_sample_corpus_matches_tiktoken(spark, sample_dir, bpe):
    doc_ids, texts = zip(*values(sample(spark, sample_dir), "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(token_ids),
            hashlib.sha256(np.array(token_ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, token_ids in zip(
            doc_ids, texts, encode_with_reference(bpe.ranks, texts)
        )
    ]
    assert values(bpe_round_trip(spark, sample_dir)) == expected


def test_round_trip_handles_edge_cases_and_preserves_other_columns(spark, bpe):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (30, "twice"),
        (30, "twice"),
        (None, "nameless"),
    ]
    docs_df = with_conflicting_columns(create_documents(spark, rows))
    result_df = bpe.decode(bpe.encode(docs_df.withColumn("token_ids", docs_df.lang)))
    assert result_df.columns == [*docs_df.drop("text").columns, "token_ids", "decoded"]
    expected_ids = encode_with_reference(bpe.ranks, [text for _, text in rows])
    assert values(result_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, ids, (text or "").encode())
        for (doc_id, text), ids in zip(rows, expected_ids)
    ]


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_round_trip_handles_empty_and_null_input(spark, bpe, texts):
    result_df = bpe.decode(bpe.encode(documents(spark, texts)))
    assert values(result_df, "token_ids", "decoded") == [([], b"")] * len(texts)


def test_unknown_ids_decode_to_null(spark, bpe):
    id_lists = [[bpe.ranks[b"a"]], None, [10**6], [-1], [None, 1]]
    tokens_df = create_df(
        spark, "place int, token_ids array<int>", enumerate(id_lists)
    ).coalesce(1)
    decoded = values(bpe.decode(tokens_df), "place", "decoded")
    assert decoded == list(enumerate([b"a", b"", None, None, None]))
