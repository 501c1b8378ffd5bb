"""Pre-tokenization with the letter and number categories pinned to Unicode 16.0.

This is the version tiktoken uses. The ``regex`` package tracks newer Unicode releases, and token
ids must not change when it is upgraded. Any character it categorizes differently is therefore
replaced with a placeholder from the correct category during matching.
"""

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Letters and numbers added since Unicode 15.0, the version bundled with Python 3.12.
UNICODE_16_ADDITIONS = {
    "L": """
        1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389
        1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C
        18CFF 1E5D0-1E5ED 1E5F0 2EBF0-2EE5D""",
    "N": "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}
CLASS_SIZES = {"L": 141_028, "N": 1_911}

# A letter, a number and a symbol, none of which appears literally in a split pattern.
PLACEHOLDER_CHARS = {"L": "ª", "N": "²", None: "¤"}


class PreTokenizer:
    """Splits text with a pattern whose only Unicode classes are letters, numbers and whitespace."""

    # Placeholder map, computed once and serialized to the executors with the class.
    _stand_ins: dict[int, str] | None = None

    def __init__(self, pattern: str) -> None:
        if PreTokenizer._stand_ins is None:
            PreTokenizer._stand_ins = _build_placeholder_map()
        self._pattern = regex.compile(pattern)
        self._any_of_them = _character_class(sorted(self._stand_ins))

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the pre-tokens of each text, or an empty list for a null text."""
        for value, needs_placeholders in zip(
            texts, pc.match_substring_regex(texts, self._any_of_them)
        ):
            text = value.as_py() or ""
            if needs_placeholders.as_py():
                matches = self._pattern.finditer(text.translate(self._stand_ins))
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield self._pattern.findall(text)


def _build_placeholder_map() -> dict[int, str]:
    """Map code points that ``regex`` and Unicode 16.0 categorize differently to placeholders."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    regex_categories = {
        c: category
        for category in CLASS_SIZES
        for c in regex.findall(rf"\p{{{category}}}", all_chars)
    }
    pinned_categories = {
        c: category
        for c in all_chars
        if (category := unicodedata.category(c)[0]) in CLASS_SIZES
    }
    for category, spans in UNICODE_16_ADDITIONS.items():
        for bounds in (span.split("-") for span in spans.split()):
            pinned_categories |= dict.fromkeys(
                all_chars[int(bounds[0], 16) : int(bounds[-1], 16) + 1], category
            )
    if Counter(pinned_categories.values()) != CLASS_SIZES:
        raise RuntimeError(
            f"Unicode 16.0 cannot be derived from {unicodedata.unidata_version}."
        )
    return {
        ord(c): PLACEHOLDER_CHARS[pinned_categories.get(c)]
        for c, _ in regex_categories.items() ^ pinned_categories.items()
    }


def _character_class(code_points: list[int]) -> str:
    """Build a character class from sorted code points, adding U+10FFFF so it is never empty."""
    runs = groupby(
        enumerate([*code_points, sys.maxunicode]), lambda pair: pair[1] - pair[0]
    )
    spans = ([code_point for _, code_point in run] for _, run in runs)
    return (
        "[" + "".join(rf"\x{{{span[0]:X}}}-\x{{{span[-1]:X}}}" for span in spans) + "]"
    )
