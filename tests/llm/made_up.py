"""Synthetic test documents and reference implementations of the operators' logic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stargauge.execution import create_local_df
from stargauge.sources.tables import SCHEMAS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_SYLLABLES = "ta ne ri so mu ka le vo".split()

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "row key size score content node words blob count ids label x shard slot copies a.b".split()


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE ",
    "Two joined É é İ",
    "🙂 你好\x00 \x1cx\x85",
    "same line\nsame line\n\n \nsame line\r\n",
    "spam " * 400,
    "x" * 70_000,
    prose(0, 30_000),
]


def make_rows(texts, first_id: int = 0, **overrides) -> list[dict]:
    defaults = {"lang": "en", "source": "web"} | overrides
    return [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), **defaults}
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_rows() -> list[dict]:
    """Build rows with edge-case texts, duplicates, an ID with two texts, and nulls in all other columns."""
    rows = make_rows(EDGE_CASE_TEXTS, first_id=9000)
    null_metadata_row = {
        "doc_id": None,
        "text": prose(1),
        "lang": None,
        "source": None,
        "n_chars": None,
    }
    return [*rows, rows[3], rows[-1], {**rows[4], "text": prose(2)}, null_metadata_row]


def make_documents_df(spark, rows: list[dict]):
    """Build a documents DataFrame with extra columns to expose column name collisions."""
    df = create_local_df(spark, rows, SCHEMAS["documents"])
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def labels(spark, column: str, labels_by_id: dict):
    rows = [{"doc_id": doc_id, column: label} for doc_id, label in labels_by_id.items()]
    return create_local_df(spark, rows, f"doc_id long, {column} int")


def write_documents(spark, data_dir: Path, rows: list[dict]) -> str:
    pq.write_table(
        make_documents_df(spark, rows).toArrow(), data_dir / "documents.parquet"
    )
    return str(data_dir)


def read_table_rows(data_dir: Path, table_name: str = "documents") -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def texts_array(texts) -> pa.Array:
    return pa.array([text or "" for text in texts], pa.string())
