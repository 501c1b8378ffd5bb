"""Generate a copy of the sample tables with extra duplicates, nulls and malformed values."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from closecast.sources.schemas import SCHEMAS

NON_NULLABLE_COLUMNS = {
    "auth_id",
    "case_id",
    "row_no",
    "loaded_at",
    "feed",
    "report",
    "sheet",
}
NON_NULLABLE_COLUMNS |= {"process_id", "process_kind"}

# All of these corrupted values are synthetic test data.
EDGE_CASE_NUMBERS = [
    "1e3",
    "+7",
    "-0",
    ".5",
    "5.",
    "0.005",
    "2.675",
    "1.1234567",
    "\u20037,25",
    "٣",
    "0",
]
EDGE_CASES_BY_COLUMN = {
    "event_date": [
        "2026-1-5",
        "2026-10-05T00",
        "1999-12-31",
        "2026-10-29",
        "2026-09-29",
    ],
    "period": ["202613", "2026", "202610x", "202505", "202611", "202609", "a/b=c%"],
    "qty": EDGE_CASE_NUMBERS,
    "amount": EDGE_CASE_NUMBERS,
    "figure": EDGE_CASE_NUMBERS,
    "credit_amount": EDGE_CASE_NUMBERS,
    "p202609": EDGE_CASE_NUMBERS,
    "last_updated": [
        "2026-09-06 00:30:00",
        "2026-10-01 24:00:00",
        "2026-10-01 1:02:03",
    ],
}
EDGE_CASE_TEXTS = [
    'say "hi", ok',
    "two\r\nlines",
    "back\\slash\\",
    "Ａ",
    "\U0001f600",
    "NULL",
    "#x",
]
PADDING = [" ", "\t", "\n", "\u00a0", "\u3000"]

CORRUPTION_RATE = 0.03
DUPLICATE_RATE = 0.05


def write_messy_copy(source: Path, target: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        rows += [
            dict(row) for row in rng.sample(rows, int(len(rows) * DUPLICATE_RATE) + 1)
        ]
        for row_no, row in enumerate(rows, start=1):
            for column, value in row.items():
                if column == "row_no":
                    row[column] = row_no
                elif value is not None and rng.random() < CORRUPTION_RATE:
                    row[column] = _corrupt_cell(rng, column, value)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)


def _corrupt_cell(rng: random.Random, column: str, value: object) -> object:
    null_if_allowed = value if column in NON_NULLABLE_COLUMNS else None
    if not isinstance(value, str):
        return value if column == "period" else null_if_allowed
    padded = rng.choice(["", *PADDING]) + value + rng.choice(PADDING)
    edge_case = rng.choice(EDGE_CASES_BY_COLUMN.get(column, EDGE_CASE_TEXTS))
    return rng.choice(
        [null_if_allowed, "", padded, value.upper(), edge_case, edge_case]
    )
