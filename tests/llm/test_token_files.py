import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closecast.llm import stream_vbyte, token_files
from closecast.llm.arrays import lengths_to_offsets
from closecast.llm.queries import WORD_TOKENIZER, token_file_checksums
from closecast.llm.tables import vocabulary_file
from closecast.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents,
    prose,
    sample,
    with_conflicting_columns,
)
from tests.support import values


def encode_with_reference(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(vocabulary_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def shard_of(file):
    return int(file.parent.name.removeprefix("shard="))


def test_stream_vbyte_encodes_expected_bytes():
    numbers = np.array([1, 0x0102, 0x010203, 0x01020304, 255, 256])
    control, data = stream_vbyte.encode(numbers, np.array([0, 5, 5, 6]))
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0]), b"", bytes([0b01])]
    assert data.to_pylist() == [
        bytes([1, 2, 1, 3, 2, 1, 4, 3, 2, 1, 255]),
        b"",
        bytes([0, 1]),
    ]


@given(
    st.lists(
        st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)))
    )
)
def test_stream_vbyte_round_trip(sequences):
    numbers = np.array(
        [number for sequence in sequences for number in sequence], np.int64
    )
    counts = np.array([len(sequence) for sequence in sequences], np.int64)
    control, data = stream_vbyte.encode(numbers, lengths_to_offsets(counts))
    assert stream_vbyte.decode(control, data, counts).tolist() == numbers.tolist()


def test_decode_raises_on_truncated_data():
    with pytest.raises(ValueError, match="data bytes"):
        stream_vbyte.decode(pa.array([b"\x01"]), pa.array([b"\x07"]), np.array([1]))


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(token_files, "MAX_CACHED_WORDS", 1000)
    doc_ids, texts = zip(*values(sample(spark, sample_dir), "doc_id", "text"))
    token_ids = encode_with_reference(WORD_TOKENIZER, texts)
    checksums = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert values(token_file_checksums(spark, sample_dir)) == list(expected)


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_writes_edge_cases_in_order_and_ranks_tokens_by_frequency(
    spark, tmp_path, name, by_word
):
    texts = [*EDGE_CASE_TEXTS, " ".join(prose(1, 30_000))]
    rows = [
        (-(2**62), "first"),
        *enumerate(texts),
        (50, "twice"),
        (50, "twice"),
        (None, "last"),
    ]
    docs_df = with_conflicting_columns(create_documents(spark, rows))
    write_token_files(docs_df, str(tmp_path), vocabulary_file(name), 2, by_word)

    token_ids = encode_with_reference(name, [text for _, text in rows])
    expected = zip(
        accumulate(map(len, token_ids), initial=0),
        [doc_id for doc_id, _ in rows],
        token_ids,
    )
    stored_df = read_token_files(spark, str(tmp_path))
    assert values(stored_df, "start", "doc_id", "token_ids") == list(expected)

    files = sorted((tmp_path / "tokens").glob("*/*.parquet"), key=shard_of)
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == [doc_id for doc_id, _ in rows]
    ranks = pq.read_table(tmp_path / "ranks").sort_by("rank")
    counts = np.bincount(np.concatenate(token_ids), minlength=len(ranks))[
        ranks["token_id"]
    ]
    assert counts.tolist() == sorted(counts, reverse=True) == ranks["count"].to_pylist()


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), vocabulary_file(WORD_TOKENIZER), 2, True
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
