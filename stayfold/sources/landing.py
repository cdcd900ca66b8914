"""Read landing CSV files line by line so that malformed lines can be quarantined verbatim.

A data directory provides landing data either as optionally compressed files at
``landing/ENTITY/NAME`` or as the ``landing_lines`` table. Every file is either loaded or reported.
"""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_csv,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from stayfold.errors import StayfoldError
from stayfold.operators.sets import union_all
from stayfold.sources.files import Folder, escape_glob, join
from stayfold.sources.inputs import (
    get_files_per_batch,
    create_literal_df,
    read_input,
    stream_input,
)
from stayfold.sources.schemas import TIMESTAMP_NTZ, MONEY, RECORD_FIELDS, to_ddl

log = logging.getLogger(__name__)

LINE_COLUMNS = ("entity", "file_name", "line_no", "line_text")

# Required format for each data type. Spark's CSV reader would otherwise coerce or round values.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TYPE_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": r"-?\d+(?:\.\d+)?",
    MONEY: r"-?\d+(?:\.\d{1,2})?",
    "boolean": r"(?i:true|false)",
    "date": _DATE_PATTERN,
    TIMESTAMP_NTZ: _DATE_PATTERN + r" \d{2}:\d{2}:\d{2}(?:\.\d+)?",
}
_TEXT_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_unfit",
}
# Spark skips files whose names mark them as hidden or still being copied.
_READABLE_PATH_PATTERN = re.compile(r"[^/_.][^/]*/[^/_.][^/]*(?<!\._COPYING_)")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landing lines. Sorting by ``line_id`` gives the delivery order.

    A file that is hidden or not directly in an entity directory yields one row with a null
    ``line_text``.
    """
    if not _has_files(spark, data_dir):
        return read_input(spark, data_dir, "landing_lines")
    readable_files, unreadable_files = _list_landing_files(spark, data_dir)
    paths = [escape_glob(join(data_dir, "landing", name)) for name in readable_files]
    placeholder_df = create_literal_df(
        spark, [{"file_name": name} for name in unreadable_files], "file_name string"
    )
    return union_all(
        [add_line_numbers(_with_file_metadata(spark.read.text(paths))), placeholder_df]
    )


def stream_lines(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Stream the landing lines for one entity. Apply ``add_line_numbers`` to each micro-batch."""
    if not _has_files(spark, data_dir):
        return stream_input(spark, data_dir, "landing_lines").filter(
            col("entity") == entity
        )
    _list_landing_files(spark, data_dir)
    reader = spark.readStream.option("maxFilesPerTrigger", get_files_per_batch(spark))
    return _with_file_metadata(
        reader.text(join(escape_glob(str(data_dir)), "landing", entity, "*"))
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add line numbers to rows taken directly from a file scan, unless already numbered.

    Large files are split into blocks across tasks. Lines are numbered within each block, then
    offset by the line count of the preceding blocks, so no task has to hold a whole file.
    """
    if "line_no" in lines_df.columns:
        return lines_df
    block_keys = ["entity", "file_name", "_block"]
    preceding_window = (
        Window.partitionBy("entity", "file_name")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .count()
        .select(
            *block_keys,
            coalesce(F.sum("count").over(preceding_window), lit(0)).alias("_start"),
        )
    )
    return (
        lines_df.withColumn("_read", monotonically_increasing_id())
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(*block_keys).orderBy("_read")),
        )
        .join(offsets_df, block_keys)
        .withColumn("line_no", expr("_start + _place"))
        .select(struct("file_name", "line_no").alias("line_id"), *LINE_COLUMNS)
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines and set ``outcome`` to 'skipped', 'loaded', or 'rejected' with a ``reason``.

    The typed record of a loaded line is in the struct column named after its entity.
    """
    record_columns = {
        entity: _record(entity, fields) for entity, fields in RECORD_FIELDS.items()
    }
    well_formed_sql = " OR ".join(f"{entity} IS NOT NULL" for entity in record_columns)
    corrupt_sql = " OR ".join(
        f"{entity}._unfit IS NOT NULL" for entity in record_columns
    )
    is_skipped = expr("line_no = 1 OR trim(line_text) = ''")
    reason = (
        when(is_skipped, None)
        .when(isnull("line_text"), "hidden or misplaced file, not read")
        .when(~col("entity").isin(*record_columns), "unknown entity")
        .when(
            ~expr(well_formed_sql), "wrong quoting, field count or spelling of a value"
        )
        .when(expr(corrupt_sql), "impossible date or number out of range")
    )
    outcome = when(is_skipped, "skipped").otherwise(
        expr("if(reason IS NULL, 'loaded', 'rejected')")
    )
    return (
        lines_df.withColumns(record_columns)
        .withColumn("reason", reason)
        .withColumn("outcome", outcome)
    )


def get_loaded_records(parsed_df: DataFrame, entity: str) -> DataFrame:
    """Return the typed records for one entity, with their source file name and line ID."""
    fields = [f"{entity}.{name}" for name in RECORD_FIELDS[entity]]
    loaded_df = parsed_df.filter(col("entity") == entity).filter("outcome = 'loaded'")
    return loaded_df.select("file_name", "line_id", *fields)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines to quarantine, with their original text."""
    return parsed_df.filter("outcome = 'rejected'").select(*LINE_COLUMNS, "reason")


def _record(entity: str, fields: dict[str, str]) -> Column:
    pattern = ",".join(_field_pattern(data_type) for data_type in fields.values())
    is_match = (col("entity") == entity) & col("line_text").rlike(rf"\A{pattern}\z")
    return when(
        is_match,
        from_csv("line_text", f"{to_ddl(fields)}, _unfit string", _CSV_OPTIONS),
    )


def _field_pattern(data_type: str) -> str:
    if data_type == "string":
        return _TEXT_FIELD_PATTERN
    value_pattern = f"(?:{_TYPE_PATTERNS[data_type]})?"
    return f'(?:"{value_pattern}"|{value_pattern})'


def _has_files(spark: SparkSession, data_dir: str) -> bool:
    """Return whether landing data is provided as files rather than a table; raise if both exist."""
    landing_dir = Folder(spark, join(data_dir, "landing"))
    if not Folder(spark, join(data_dir, "landing_lines.parquet")).exists():
        return landing_dir.exists()
    if landing_dir.files():
        raise StayfoldError(
            f"{data_dir} has both landing files and landing_lines; keep only one"
        )
    return False


def _list_landing_files(
    spark: SparkSession, data_dir: str
) -> tuple[list[str], list[str]]:
    """Return the readable and unreadable landing files, logging a warning for the latter."""
    paths = Folder(spark, join(data_dir, "landing")).files()
    unreadable_files = [
        p
        for p in paths
        if not _READABLE_PATH_PATTERN.fullmatch(p) and not p.endswith("_SUCCESS")
    ]
    if unreadable_files:
        log.warning(
            "These delivered files are hidden or misplaced: %s",
            ", ".join(unreadable_files),
        )
    return list(filter(_READABLE_PATH_PATTERN.fullmatch, paths)), unreadable_files


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "element_at(split(_metadata.file_path, '/'), -2) AS entity",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS _block",
        "value AS line_text",
    )
