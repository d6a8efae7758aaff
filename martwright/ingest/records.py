"""Parse CSV lines into valid sales records and invalid lines with a rejection reason.

Spark splits lines into fields, but reads every field as a string. Its own casts are too lenient
for monetary data: they accept `1e3` and `2024-1-5`, and silently round `9.999` to two decimal
places. Each field is therefore validated against a strict pattern before it is cast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_csv,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    struct,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from martwright.functions.rows import all_of
from martwright.operators.frames import ensure_parallelism
from martwright.schema import EXPORT_SCHEMA, PERSONAL_COLUMNS
from martwright.session import session_defaults

QUARANTINE_TABLE = "csv_quarantine"

# The parser puts a line in this column if it has too few or too many fields.
CORRUPT_RECORD_COLUMN = "_miscounted"
FIELD_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in (*EXPORT_SCHEMA.names, CORRUPT_RECORD_COLUMN)
    ]
)
_TYPED_FIELDS = [field for field in EXPORT_SCHEMA if field.dataType != StringType()]
DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
PARSER_OPTIONS = {
    **DIALECT,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# A line with more fields than this fails the whole job, so it is truncated before parsing.
PARSER_MAX_FIELDS = 20_480

# Spark estimates that opening a file costs as much as reading 4 MB, but CSV is far more expensive
# per byte. With uneven file sizes, that default skews most of the parsing onto a few tasks.
BALANCED_SCAN_CONF = {"spark.sql.files.openCostInBytes": str(2**17)}


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null if it is malformed or out of range."""
    return when(
        text.rlike(rf"\A{_pattern_for_type(data_type)}\z"), text.try_cast(data_type)
    )


def parse_lines(lines_df: DataFrame, sep: str = ",") -> DataFrame:
    """Parse `line_text` into string columns; set `CORRUPT_RECORD_COLUMN` on a wrong field count."""
    line = col("line_text")
    num_fields = len(EXPORT_SCHEMA)
    # Truncate lines that might exceed the parser's limit. One extra field is enough to flag them.
    truncated = when(
        _is_long(line),
        regexp_extract(line, _leading_fields_pattern(num_fields + 1, sep), 0),
    )
    # Close a lone opening quote in the last field, or the parser would read it as the value.
    text = col("_parsed_text")
    ends_with_open_quote = text.endswith(f'{sep}"') & text.rlike(
        rf'{_terminated_fields_pattern(num_fields, sep)}"\z'
    )
    repaired = when(ends_with_open_quote, concat(text, lit('"'))).otherwise(text)
    parsed = from_csv(repaired, FIELD_SCHEMA.toDDL(), {**PARSER_OPTIONS, "sep": sep})
    # Use a generator so parsing runs once per line instead of once per field used in a filter.
    return (
        lines_df.withColumn("_parsed_text", truncated.otherwise(line))
        .select("*", inline(array(parsed)))
        .withColumn(
            CORRUPT_RECORD_COLUMN,
            coalesce(CORRUPT_RECORD_COLUMN, when(text != line, text)),
        )
        .drop("_parsed_text")
    )


def is_within_field_limit(line: Column, sep: str = ",") -> Column:
    """Check whether a line has at most `PARSER_MAX_FIELDS` fields."""
    return ~_is_long(line) | line.rlike(
        rf"{_leading_fields_pattern(PARSER_MAX_FIELDS, sep)}\z"
    )


def parse_data_lines(archive_df: DataFrame) -> DataFrame:
    """Apply `parse_lines` to a line archive, skipping header lines."""
    return parse_lines(
        ensure_parallelism(
            archive_df.filter(col("line_no") != 1), "file_name", "line_no"
        )
    )


def is_blank() -> Column:
    """Check whether `line_text` is empty or contains only spaces."""
    return trim("line_text") == ""


def get_valid_records(fields: DataFrame) -> DataFrame:
    """Return `file_name` and the 36 typed columns for lines that pass validation."""
    return fields.filter(_is_valid_record()).select("file_name", *_typed_columns())


def get_invalid_lines(fields: DataFrame) -> DataFrame:
    """Return the raw lines that fail validation, with `reason` and `bad_column`."""
    return _with_rejection_reason(fields).select(
        "file_name", "line_text", "reason", "bad_column"
    )


@contextmanager
def parse_once(fields: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield valid records (without personal columns) and invalid lines from a single parse.

    Parsing is the most expensive step of a load, so the parsed lines are persisted to executor
    disk until the context exits. Partitions on a lost executor are recomputed.
    """
    invalid_record = when(
        ~_is_valid_record(), struct("line_text", *FIELD_SCHEMA.names)
    ).alias("unsound")
    parsed_df = fields.select("file_name", *_typed_columns(), invalid_record).drop(
        *PERSONAL_COLUMNS
    )
    parsed_df.persist(StorageLevel.DISK_ONLY)
    valid_df = parsed_df.filter(isnull("unsound")).drop("unsound")
    invalid_df = parsed_df.filter(isnotnull("unsound")).select("file_name", "unsound.*")
    try:
        with session_defaults(fields.sparkSession, BALANCED_SCAN_CONF):
            yield valid_df, get_invalid_lines(invalid_df)
    finally:
        parsed_df.unpersist()


def quarantine_lines(archive_df: DataFrame) -> DataFrame:
    """Return an archive's invalid data lines with their location, `reason` and `bad_column`."""
    invalid_df = _with_rejection_reason(parse_data_lines(archive_df))
    return invalid_df.select(
        "file_name", "line_no", "line_text", "reason", "bad_column"
    )


def _is_long(line: Column) -> Column:
    return octet_length(line) >= PARSER_MAX_FIELDS


def _terminated_fields_pattern(max_fields: int, sep: str) -> str:
    """Build a regex matching up to `max_fields` leading fields, each followed by a separator."""
    sep = re.escape(sep)
    return rf'\A(?:(?:"(?:[^"]++|"")*+"|(?!")[^{sep}]*+){sep}){{0,{max_fields}}}+'


def _leading_fields_pattern(max_fields: int, sep: str) -> str:
    return rf'{_terminated_fields_pattern(max_fields - 1, sep)}(?:"(?:[^"]++|"")*+"?|[^{re.escape(sep)}]*+)'


def _typed_columns() -> list[Column]:
    return [col(field.name).try_cast(field.dataType) for field in EXPORT_SCHEMA]


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, DateType):
        return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if isinstance(data_type, DecimalType):
        return rf"-?[0-9]+(?:\.[0-9]{{1,{data_type.scale}}})?"
    return "-?[0-9]+"


def _is_valid_record() -> Column:
    """Check that the field count is correct and `parse_field` accepts every non-empty field.

    This runs on every line, so it uses one combined regex rather than one per field.
    """
    joined_values = array_join(array(*(field.name for field in _TYPED_FIELDS)), ",", "")
    pattern = ",".join(
        f"(?:{_pattern_for_type(field.dataType)})?" for field in _TYPED_FIELDS
    )
    in_range = all_of(
        isnull(field.name) | isnotnull(col(field.name).try_cast(field.dataType))
        for field in _TYPED_FIELDS
    )
    return (
        isnull(CORRUPT_RECORD_COLUMN)
        & joined_values.rlike(rf"\A{pattern}\z")
        & in_range
    )


def _first_invalid_column() -> Column:
    def get_name_if_invalid(field: StructField) -> Column:
        text = col(field.name)
        return when(
            isnotnull(text) & isnull(parse_field(text, field.dataType)), field.name
        )

    return coalesce(*map(get_name_if_invalid, _TYPED_FIELDS))


def _with_rejection_reason(fields: DataFrame) -> DataFrame:
    structural_error = when(is_blank(), "blank").when(
        isnotnull(CORRUPT_RECORD_COLUMN), "field_count"
    )
    return (
        fields.withColumn(
            "bad_column", when(isnull(structural_error), _first_invalid_column())
        )
        .withColumn(
            "reason", structural_error.when(isnotnull("bad_column"), "bad_value")
        )
        .filter(isnotnull("reason"))
    )
