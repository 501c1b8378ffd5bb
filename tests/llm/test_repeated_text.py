from collections import Counter

import pytest

from closecast.llm import repeated_text, tasks
from closecast.llm.queries import deduplicated_texts
from closecast.llm.repeated_text import TextDeduplicator
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents,
    prose,
    sample,
    with_conflicting_columns,
    split_words,
)
from tests.support import values

LINE = "All rights are reserved héré"


def find_repeated_word_positions(texts, min_line_words=1, passage_words=50):
    """Map each document ID to the word positions covered by previously seen lines or windows."""
    first_seen, repeated_positions = {}, {}
    for doc_id, text in sorted(texts):
        words, spans, offset = split_words(text.lower()), [], 0
        for line in text.split("\n"):
            length = len(split_words(line))
            spans += [(offset, length)] * (length >= min_line_words)
            offset += length
        if window_size := passage_words:
            spans += [
                (start, window_size) for start in range(len(words) - window_size + 1)
            ]
        repeated_positions[doc_id] = set()
        for start, length in sorted(spans):
            location = doc_id, start
            if (
                first_seen.setdefault(tuple(words[start : start + length]), location)
                != location
            ):
                repeated_positions[doc_id].update(range(start, start + length))
    return repeated_positions


def get_removed_word_positions(text, spans):
    return {
        position
        for start, end in spans
        for position in range(
            len(split_words(text[:start])), len(split_words(text[:end]))
        )
    }


@pytest.mark.parametrize(
    "settings", [{}, {"passage_words": None}, {"min_line_words": 5, "passage_words": 3}]
)
def test_sample_deduplication_matches_brute_force(
    spark, sample_dir, monkeypatch, settings
):
    monkeypatch.setattr(repeated_text, "UNITS_PER_SHARD", 40_000)
    monkeypatch.setattr(tasks, "SLICE_SIZE", 100_000)
    docs_df = sample(spark, sample_dir)
    texts = dict(docs_df.select("doc_id", "text").collect())
    expected = find_repeated_word_positions(texts.items(), **settings)
    if settings:
        rows = TextDeduplicator(**settings).remove(docs_df.repartition(4)).collect()
    else:
        rows = deduplicated_texts(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(expected.values())
    for row in rows:
        text = texts[row.doc_id]
        assert get_removed_word_positions(text, row.removed) == expected[row.doc_id]
        boundaries = [
            0,
            *(offset for span in row.removed for offset in span),
            len(text),
        ]
        assert row.text == "".join(
            text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )


def test_removes_duplicate_lines_with_one_newline_and_reports_code_point_offsets(spark):
    uppercase = "ALL  RIGHTS\tARE RESERVED HÉRÉ"
    texts = [
        f"{LINE}\nYes.\n{LINE}",
        f"é🙂\n{uppercase}\nNo.",
        f"{LINE}\nend",
        f" {LINE}\n",
    ]
    texts.append("Well\nyes.")
    assert values(
        TextDeduplicator().remove(documents(spark, texts)), "doc_id", "text", "removed"
    ) == [
        (0, f"{LINE}\nYes.", [(33, 62)]),
        (1, "é🙂\nNo.", [(3, 33)]),
        (2, "end", [(0, 29)]),
        (3, "", [(0, 30)]),
        (4, "Well", [(4, 9)]),
    ]


def test_keeps_only_first_occurrence_of_inline_passage(spark):
    passage = prose(0, 51)
    texts = [
        " ".join(prose(n, n % 7) + passage + prose(-n, n % 5))
        for n in range(1000, 1300)
    ]
    texts = [
        text.replace("w", f"d{n}", n % 7) for n, text in zip(range(1000, 1300), texts)
    ]
    texts.append(" ".join(prose(1, 60_000) + passage))
    cleaned = dict(
        values(TextDeduplicator().remove(documents(spark, texts)), "doc_id", "text")
    )
    assert cleaned[0] == texts[0]
    doc_frequency = Counter(
        word for text in cleaned.values() for word in set(split_words(text))
    )
    assert all(doc_frequency[word] <= 2 for word in passage)
    assert split_words(cleaned[300])[:60_000] == prose(1, 60_000)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, LINE),
        (20, LINE),
        (None, LINE),
        (21, LINE),
        (21, LINE),
    ]
    docs_df = with_conflicting_columns(create_documents(spark, rows))
    cleaned_df = TextDeduplicator().remove(
        docs_df.withColumn("removed", docs_df.source)
    )
    assert cleaned_df.columns == [*docs_df.columns, "removed"]
    assert Counter(values(cleaned_df, "doc_id", "text")) == Counter(
        [*rows[:-2], (21, ""), (21, "")]
    )
    assert TextDeduplicator().remove(docs_df.limit(0)).collect() == []
