"""Small synthetic corpora and helpers for testing the text operators."""

import random
import zlib
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta ve wi xo zü".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "İstanbul ÉCOLE Straße ǅ 漢字かな 🙂🙂 e\u0301",
    "no\u00a0break\u2003em\u2028line\x85next\x1cfile \x00 nul",
    "  spaces   between\n\n\nlines \n it's 3.14, isn't it?\r\n",
    "x" * 3000,
    "same line\nsame line\n\nsame line\n \n \nother line",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_hash words score kept fingerprint root ids count row sequence cohort tokens host"


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of synthetic words with a skewed frequency distribution."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3, 3, 4])))
        for _ in range(n_words)
    ]
    lines = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMNS.split()
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).withColumns(extra_columns).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) rows with optional language and source."""
    return table(spark, rows, "doc_id bigint, text string, lang string, source string")


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows with edge-case and very long texts, null and duplicate ids, and a duplicate row."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(-1, 20_000)], first_id))
    rows += [
        (None, generate_text(-2, 50)),
        (None, generate_text(-3, 55)),
        (-7, generate_text(-4, 60)),
    ]
    return rows + [(-7, generate_text(-5, 70))] * 2


def stored(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def is_held_out(doc_id: int | None, folds: int) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % folds == 0
