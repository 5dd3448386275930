"""Small test corpora and assertion helpers. All text, addresses and numbers are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ou ing wh sh ly".split(),
    "de": "sch ung ei ü ä ch keit ver ge be tz pf ß ach lich zu".split(),
    "ru": "ст но то на ен ов ни ра во ко пр ый ть ся".split(),
}

# Extra column names that collide with the operators' intermediate or output columns,
# or that require quoting.
CONFLICTING_COLUMNS = (
    "address id size Shard slot serial section pool start block part words numbers ids pieces "
    "matches license score kept row node label vote taken quality carried_0 _metadata a.b"
).split()


def prose(seed: int, num_words: int, language: str = "en") -> str:
    """Generate a deterministic text of `num_words` words from the language's syllables."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the words at the given positions with unique placeholder tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split a text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = f"{prose(99, 60_000)}\nWrite to last.line@example.org\nReleased under the MIT License."

EDGE_CASE_ROWS = [
    *(
        (n, prose(n, 30 + n, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["en", "de"] * 12)
    ),
    *[(30, prose(30, 40), "en", "s0")] * 3,
    (30, prose(31, 40), "en", "s1"),
    (None, prose(32, 40), "en", "s1"),
    (None, prose(0, 30), None, None),
    (None, None, None, None),
    (-5, None, "en", "s0"),
    (2**63 - 1, "", "de", "😀"),
    (41, " \t\n\x0b\x0c\r", "en", "ｚ"),
    (42, "123 456 !!!", "en", None),
    (43, "a\x00b\xa0c 😀 É", None, ""),
    (44, LONG_TEXT, "en", "s2"),
]


def write_documents(
    output_dir: Path, rows: Sequence[tuple], extra_columns: Sequence[str] = ()
) -> str:
    """Write (doc_id, text[, lang[, source]]) rows to `documents.parquet` in `output_dir`."""
    doc_records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    for record in doc_records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    table = pa.Table.from_pylist(doc_records, DOCUMENT_SCHEMA)
    for name in extra_columns:
        table = table.append_column(
            name, pa.array([f"own {name}"] * len(rows), pa.string())
        )
    pq.write_table(table, output_dir / "documents.parquet")
    return str(output_dir)


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries, one per row."""
    return df.toArrow().to_pylist()


def assert_only_adds_columns(
    actual_rows: list[dict], docs: DataFrame, added_columns: Sequence[str]
) -> None:
    """Assert that the result has exactly the input's rows and columns, plus `added_columns`."""
    input_columns = [name for name in docs.columns if name.lower() not in added_columns]
    assert all(
        sorted(row) == sorted([*input_columns, *added_columns]) for row in actual_rows
    )
    expected_counts, actual_counts = (
        Counter(tuple(row[name] for name in input_columns) for row in rows)
        for rows in (records(docs), actual_rows)
    )
    assert actual_counts == expected_counts


def brute_force_components(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> list[int]:
    """Compare all pairs and label each item with the smallest index in its connected component."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and is_linked(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def assert_components_match(
    actual_rows: list[dict], expected_labels: Sequence[int]
) -> None:
    """Assert that each component uses its smallest `doc_id` as ID and keeps one row with that ID."""
    for label in set(expected_labels):
        members = [
            row
            for row, row_label in zip(actual_rows, expected_labels)
            if row_label == label
        ]
        min_doc_id = min(
            (row["doc_id"] for row in members if row["doc_id"] is not None),
            default=None,
        )
        assert {row["component_id"] for row in members} == {min_doc_id}
        assert [row["doc_id"] for row in members if row["kept"]] == [min_doc_id]
