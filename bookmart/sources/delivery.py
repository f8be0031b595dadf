"""Read, validate and write the CSV format for customer, worker and booking deliveries and exports.

Each file has a header followed by one record per line, with columns in schema order. Fields may be
enclosed in double quotes, and embedded quotes are escaped by doubling. An empty field or `NA` is
null. Lines that are empty or contain only spaces and tabs are skipped.

Records are read as strings and then validated. A validated record has the table's typed columns
plus `reason`, `bad_column` and `line_text`, which describe the error if the record is rejected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    regexp_extract,
    replace,
    struct,
    substring_index,
    to_csv,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from bookmart.functions.names import quote_identifiers, literal, quoted
from bookmart.functions.parsing import prevent_inlining, strict_cast
from bookmart.schemas import TEXT, table_schema
from bookmart.scratch import Materializer, materialize
from bookmart.sources.files import literal_path

NULL_VALUES = ("", "NA")

# Marker file indicating that quoted fields in its folder may contain line breaks.
MULTI_LINE_MARKER = "_MULTI_LINE"

_CSV_OPTIONS = {
    "escape": '"',
    # The default is NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "header": True,
}
_FIELDS_COLUMN = "_fields"
# An unclosed quote consumes only the rest of its own line.
_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+)?[^,]*+)'
_NOT_BLANK_PREDICATE = r"RLIKE r'[^ \t]'"


class HeaderError(ValueError):
    """Raised when a file's header does not match the schema's column names and order."""


def read_delivery(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    materializer: Materializer = materialize,
    multi_line: bool = False,
) -> DataFrame:
    """Read, validate and materialize CSV files or folders, adding `file_path` to each record.

    A header mismatch raises an error. Set `multi_line` if quoted fields contain line breaks. Files
    are not splittable in that mode.
    """
    if multi_line:
        return materializer(
            _validate_records(
                _read_multi_line_files(spark, paths, schema),
                schema,
                _reconstruct_line_text(schema),
            )
        )
    return validate_lines(
        read_lines(spark.read, list(map(literal_path, paths))), schema, materializer
    )


def read_lines(
    reader: DataFrameReader | DataStreamReader, patterns: str | list[str]
) -> DataFrame:
    """Read the non-blank lines of CSV files, including headers, as input for `validate_lines`."""
    lines_df = reader.text(patterns, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS _block",
        "value AS line_text",
    )
    return lines_df.where(f"line_text {_NOT_BLANK_PREDICATE}")


def validate_lines(
    lines_df: DataFrame, schema: StructType, materializer: Materializer
) -> DataFrame:
    """Validate each file's header and records. Collects one row per file to the driver."""
    expected_names = ", ".join(literal(name.lower()) for name in schema.names)
    is_header = (
        f"transform({_FIELDS_COLUMN}, name -> lower(name)) = array({expected_names})"
    )
    # Checking the first field short-circuits the full header comparison for almost every line.
    first_field_matches = (
        f"lower({_FIELDS_COLUMN}[0]) = {literal(schema.names[0].lower())}"
    )
    parsed_df = _split_fields(
        lines_df.selectExpr("*", "monotonically_increasing_id() AS _line")
    )
    flagged_df = parsed_df.selectExpr(
        "*", f"{first_field_matches} AND {is_header} AS _names"
    )
    validated_df = materializer(_validate_records(flagged_df, schema))

    first_line = expr("min(struct(_line, _names AS is_header)) AS first")
    header_rows = (
        validated_df.where("_block = 0").groupBy("file_path").agg(first_line).collect()
    )
    if invalid_paths := sorted(
        row.file_path for row in header_rows if not row.first.is_header
    ):
        raise HeaderError(
            f"The header does not conform to {schema.names} in {', '.join(invalid_paths)}"
        )
    header_line_ids = ", ".join(["-1", *(str(row.first[0]) for row in header_rows)])
    return validated_df.where(f"_line NOT IN ({header_line_ids})").drop(
        "_block", "_line", "_names"
    )


def rejected_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the non-empty data lines that fail validation, with `reason` and `bad_column`."""
    validated_df = _validate_records(
        _split_fields(lines_df.where("line_no > 1 AND line_text != ''")), schema
    )
    return filter_rejected(validated_df).select(
        *lines_df.columns, "reason", "bad_column"
    )


def filter_accepted(checked: DataFrame) -> DataFrame:
    return checked.where("reason IS NULL")


def filter_rejected(checked: DataFrame) -> DataFrame:
    return checked.where("reason IS NOT NULL")


def file_name() -> Column:
    """Extract the file name from `file_path`, preferring a `file_name=(...)` partition value."""
    path = _percent_decode(col("file_path"))
    partition_pattern = r"/file_name=\(([^/]*)\)/[^/]+\z"
    partition_value = when(
        path.rlike(partition_pattern),
        _percent_decode(regexp_extract(path, partition_pattern, 1)),
    )
    return partition_value.otherwise(substring_index(path, "/", -1)).alias("file_name")


def write_rejects(checked: DataFrame, folder: str) -> None:
    """Quarantine rejected lines as JSON, with their source file and rejection reason."""
    filter_rejected(checked).select(
        file_name(), "line_text", "reason", "bad_column"
    ).write.json(folder)


def write_delivery(rows: DataFrame, folder: str) -> None:
    """Write rows as UTF-8 CSV files in the delivery format. `folder` must not already exist."""
    string_df = rows.selectExpr(
        *[f"string({name}) AS {name}" for name in map(quoted, rows.columns)]
    )
    string_df.write.options(**_CSV_OPTIONS, emptyValue="", lineSep="\n").csv(folder)


def _split_fields(lines_df: DataFrame) -> DataFrame:
    """Split each line into a field array. `from_csv` would fail the job on a line with too many fields."""
    raw_fields = f"regexp_extract_all(',' || line_text, {literal(_FIELD_PATTERN)})"
    unquoted_field = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    fields = expr(
        f"""transform({raw_fields}, field -> if(field LIKE '"%"', {unquoted_field}, field))"""
    )
    return lines_df.withColumn(_FIELDS_COLUMN, prevent_inlining(fields))


def _read_multi_line_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read multi-line records into field arrays, setting `line_text` only on a field count mismatch."""
    options = {"multiLine": True, "enforceSchema": False, "maxColumns": 1_000_000}
    reader = spark.read.schema(
        table_schema(**dict.fromkeys([*schema.names, "_miscounted"], TEXT))
    )
    reader = reader.options(
        **_CSV_OPTIONS, **options, columnNameOfCorruptRecord="_miscounted"
    )
    records_df = reader.csv(list(map(literal_path, paths)), recursiveFileLookup=True)
    return records_df.select(
        "_metadata.file_path",
        expr(
            f"if(_miscounted IS NULL, array({quote_identifiers(schema.names)}), array()) AS {_FIELDS_COLUMN}"
        ),
        prevent_inlining(col("_miscounted")).alias("line_text"),
    ).where(
        f"size({_FIELDS_COLUMN}) > 1 OR coalesce(line_text, get({_FIELDS_COLUMN}, 0)) {_NOT_BLANK_PREDICATE}"
    )


def _reconstruct_line_text(schema: StructType) -> Column:
    """Return `line_text`, falling back to serializing the fields as CSV, which is slow."""
    fields = struct(*[get(_FIELDS_COLUMN, index) for index in range(len(schema))])
    return coalesce("line_text", to_csv(fields, {**_CSV_OPTIONS, "header": False}))


def _validate_records(
    records_df: DataFrame, schema: StructType, line_text: Column | None = None
) -> DataFrame:
    """Cast fields to the schema's types and flag invalid records with `reason` and `bad_column`.

    If given, `line_text` overrides the existing column and is evaluated only for rejected records.

    Field extraction and null normalization are separate projections. Inlining them in every cast
    and check makes Spark generate a method too large to JIT-compile, so the JVM interprets it.
    """
    raw_columns = {}
    normalized_columns = {}
    typed_columns = {}
    bad_column_cases = []
    for index, field in enumerate(schema):
        text_name = f"_text_{index}"
        quoted_name = quoted(field.name)
        raw_columns[text_name] = get(_FIELDS_COLUMN, index)
        normalized_columns[text_name] = when(
            ~col(text_name).isin(*NULL_VALUES), col(text_name)
        )
        typed_columns[field.name] = col(text_name)
        if field.dataType != TEXT:
            typed_columns[field.name] = strict_cast(
                typed_columns[field.name], field.dataType
            )
            cast_failed = f"{text_name} IS NOT NULL AND {quoted_name} IS NULL"
            bad_column_cases.append(f"WHEN {cast_failed} THEN {literal(field.name)}")
    when_count_mismatch = f"WHEN size({_FIELDS_COLUMN}) != {len(schema)}"
    bad_column = (
        f"CASE {when_count_mismatch} THEN string(NULL) {' '.join(bad_column_cases)} END"
    )
    when_bad_value = "WHEN bad_column IS NOT NULL"
    reason = f"CASE {when_count_mismatch} THEN 'field_count' {when_bad_value} THEN 'bad_value' END"
    typed_df = (
        records_df.withColumns(raw_columns)
        .withColumns(normalized_columns)
        .withColumns(typed_columns)
    )
    flagged_df = typed_df.selectExpr("*", f"{bad_column} AS bad_column").drop(
        *normalized_columns
    )
    validated_df = flagged_df.selectExpr("*", f"{reason} AS reason")
    rejected_line_text = when(
        isnotnull("reason"), col("line_text") if line_text is None else line_text
    )
    return validated_df.withColumn("line_text", rejected_line_text).drop(_FIELDS_COLUMN)


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
