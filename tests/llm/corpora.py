"""Synthetic documents covering the row and column edge cases found in real corpora."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from namesake.llm.corpus import SCHEMAS
from tests.support.compare import frame

SYLLABLES = {
    "ka": "ka ki ku ta to sa shi na mo ri".split(),
    "br": "brei sch ung keit lich ach zw pf ö ß".split(),
    "ру": "ра по ст ни ов ли де за мы ю".split(),
}

# Names of the operators' intermediate and output columns.
CLASHING_COLUMNS = """
    doc_key document digest kept keep_id group_size fingerprint component component_id count stays
    spans candidates notices score rejected lang_pred toxic ids start length offset sequence_id
    n_tokens hash position values item_id draw passages family variant term _salt _first _row
    """.split()


def prose(seed: int, n_words: int = 60, lang: str = "ka") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words) + "."


LONG_TEXT = prose(0, 40_000)

# Each row is (ID, text, language).
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "ka"),
    (3, " \t\n ", "ka"),
    (4, LONG_TEXT, "ka"),
    (5, "x" * 50_000, None),
    (6, "Ünï 🚗 code\x00 日本語", "br"),
    (7, prose(7), "ka"),
    (7, prose(7), "ka"),
    (7, prose(8, lang="br"), "br"),
    (None, prose(9), "ka"),
    (None, prose(10), None),
    (-(2**63), "1234 !?", "ka"),
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of (ID, text, language) rows with extra columns to test name collisions."""
    docs = frame(spark, rows, SCHEMAS["documents"])
    return docs.withColumns({name: lit("extra") for name in (*CLASHING_COLUMNS, "a.b")})


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write `documents`, `benchmark` and `labels` as Parquet; omitted tables are written empty."""
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (col, arrow_types[dtype]) for col, dtype in map(str.split, ddl.split(","))
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
