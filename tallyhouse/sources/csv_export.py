"""Parse CSV exports into typed tables and quarantine every malformed line.

Spark's CSV reader repairs broken quoting, accepts ``1e3`` as an amount and does not report which
line failed. To reject exactly the invalid lines, this module splits and validates them itself.

An export arrives as the table ``csv_lines``, with one row per line of text, or as text files under
``<table>.csv``. Records never span multiple lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    when,
)

from tallyhouse.functions.columns import prevent_filter_pushdown
from tallyhouse.functions.times import read_day
from tallyhouse.operators.ordered import with_preceding_sum
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.schemas import COLUMNS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versions import Version
from tallyhouse.sources.warehouse import Table

# An RFC 4180 field. Possessive quantifiers never backtrack, so lines of any length are safe.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = rf"^(?>{_FIELD})(?:,(?>{_FIELD}))*+\z"

_NUMBER_PATTERNS = {"bigint": r"^-?\d+\z", "double": r"^-?\d+(?:\.\d+)?\z"}

# Validation fast path: a line whose fields all match these is known to be valid without parsing.
_SIMPLE_FIELD_PATTERNS = {
    "bigint": r"\d{1,18}+",
    "double": r"-?\d++(?:\.\d++)?",
    "date": r"2\d{3}-(?!02-29|02-30)(?:0[1-9]|1[0-2])-(?:[12]\d|0[1-9]|30)",
    "string": r'[^",]*+',
}


def export_name(inputs: Folder, target: str) -> str:
    """Return the export path for ``target`` within the input folder; text files take precedence."""
    return f"{target}.csv" if inputs.exists(f"{target}.csv") else "csv_lines.parquet"


def read_export(inputs: Folder, target: str) -> DataFrame:
    """Read the export for ``target`` and parse it with :func:`parse_lines`."""
    name = export_name(inputs, target)
    if name.endswith(".csv"):
        lines = with_line_numbers(inputs.spark.read.text(inputs.path(name)))
    else:
        lines = read_input(inputs.spark, inputs.location, "csv_lines")
        lines = lines.filter(col("target") == target)
    return parse_lines(lines, COLUMNS[target])


def with_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Add ``file_name``, ``line_no`` and a global ``line_id`` to lines read from text files.

    A large file is read in blocks by many tasks. Each task numbers its own lines, which are then
    offset by the line counts of the preceding blocks. Files are ordered by name.
    """
    lines = materialize(
        raw_lines.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
    )
    keys = ["file_name", "block"]
    blocks = lines.groupBy(*keys).agg(
        F.min("position").alias("first"), count("*").alias("size")
    )
    blocks = with_preceding_sum(
        blocks, ["file_name"], ["block"], "size", "before_in_file"
    )
    blocks = with_preceding_sum(blocks, [], keys, "size", "before_in_export")
    block_line_no = col("position") - col("first") + 1
    return lines.join(materialize(blocks), keys).select(
        (col("before_in_export") + block_line_no).alias("line_id"),
        "file_name",
        (col("before_in_file") + block_line_no).alias("line_no"),
        "line",
    )


def parse_lines(lines: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Parse each line into a row typed according to ``columns``, skipping headers and empty lines.

    ``problem`` holds the rejection reason, or null for an accepted line. Empty fields, quoted or
    not, become null. String values are preserved as written.
    """
    line, fields = col("line"), col("fields")
    texts = {
        f"{name}_text": _unquote(get(fields, index))
        for index, name in enumerate(columns)
    }
    values = {
        name: _parse_field(col(f"{name}_text"), dtype)
        for name, dtype in columns.items()
    }

    problem = when(fields.isNull(), "broken quoting")
    problem = problem.when(size(fields) != len(columns), "wrong number of fields")
    for name in columns:
        problem = problem.when(
            isnotnull(f"{name}_text") & isnull(name), f"unreadable {name}"
        )
    record = prevent_filter_pushdown(struct(*columns, problem.alias("problem")))
    return (
        lines.filter((col("line_no") != 1) & (line != ""))
        .withColumn("fields", _fields(line))
        .withColumns(texts)
        .withColumns(values)
        .withColumn("record", record)
        .select("line_id", "file_name", "line_no", "line", "record.*")
    )


def accepted_rows(export: DataFrame, target: str) -> DataFrame:
    """Return the export's valid rows with the target table's columns."""
    return export.filter(col("problem").isNull()).select(*COLUMNS[target])


def rejected_lines(export: DataFrame, target: str) -> DataFrame:
    """Return the rejected lines with their file name, line number and rejection reason."""
    pattern = ",".join(
        _SIMPLE_FIELD_PATTERNS[dtype] for dtype in COLUMNS[target].values()
    )
    rejected = export.filter(
        ~col("line").rlike(rf"^{pattern}\z") & col("problem").isNotNull()
    )
    return rejected.select("file_name", "line_no", "line", "problem")


def set_aside(export: DataFrame, target: str, quarantine: Table) -> int:
    """Overwrite ``quarantine`` with the rejected lines, avoiding small files; return the count."""
    return quarantine.replace(
        rejected_lines(export, target).hint("rebalance")
    ).row_count


def load_export(
    export: DataFrame, target: str, table: Table, quarantine: Table, **metadata
) -> Version:
    """Quarantine the rejected lines, then overwrite ``table`` with the accepted rows."""
    rejected = set_aside(export, target, quarantine)
    return table.replace(
        accepted_rows(export, target), figures={"rejected": rejected}, **metadata
    )


def _fields(line: Column) -> Column:
    """Split a line into raw fields, returning null if the quoting is malformed."""
    matched = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), matched
    )


def _unquote(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    inner = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )


def _parse_field(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return text
    if dtype == "date":
        return read_day(text)
    return when(text.rlike(_NUMBER_PATTERNS[dtype]), text.try_cast(dtype))
