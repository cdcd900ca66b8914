"""Export results for downstream consumers. Each export is written to a new numbered directory."""

from pyspark.sql import DataFrame

from stayfold.sources.files import Folder, join

# Nulls are written as empty fields and empty strings as "". Whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Spark reads empty strings as null unless nullValue is overridden. This sentinel uses Unicode
# noncharacters, which are reserved for internal use, and is never written to a file.
_NULL_SENTINEL = f"{chr(0xFDD0)}null{chr(0xFDD1)}"


def export_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` losslessly as CSV with a header and return the data read back from the files."""
    path = _next_export_path(df, join(output_dir, name))
    df.write.options(**_CSV_OPTIONS).csv(path)
    reader = df.sparkSession.read.schema(df.schema)
    return reader.options(
        **_CSV_OPTIONS, multiLine="true", nullValue=_NULL_SENTINEL
    ).csv(path)


def export_json(df: DataFrame, output_dir: str, name: str) -> str:
    """Write ``df`` as JSON Lines and return the export directory."""
    path = _next_export_path(df, join(output_dir, name))
    df.write.option("ignoreNullFields", "false").json(path)
    return path


def _next_export_path(df: DataFrame, parent_dir: str) -> str:
    existing_paths = Folder(df.sparkSession, parent_dir).glob("[0-9]" * 6)
    return join(
        parent_dir, f"{int(existing_paths[-1][-6:]) + 1 if existing_paths else 1:06d}"
    )
