"""CSV ingestion: direct reads for files with a common header, and line-by-line validation for untrusted files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    when,
)

from statloom.functions.categories import recode
from statloom.functions.text import parse_number
from statloom.plans.frames import create_small_df
from statloom.plans.joins import lookup_join
from statloom.plans.lineage import materialize
from statloom.plans.ordering import number_rows, with_group_position

# Possessive quantifiers keep matching linear in the length of the line.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
RECORD_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"


class IngestResult(NamedTuple):
    """Typed ``records`` and the ``rejected`` lines, each with its rejection reason."""

    records: DataFrame
    rejected: DataFrame


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files with a common header, treating 'NA' as null. Without a schema, an extra pass infers the types."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        inferSchema=schema is None,
        nullValue="NA",
        escape='"',
    )


def read_lines(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Recursively read files of any extension and return (file_id, line_no, line_text) rows and a file listing.

    Files are numbered from 1 in ``path`` order, and large files are read in splits. Spark skips names that
    start with a dot or an underscore; those directly under ``input_dir`` are listed with a null ``file_id``.
    """
    lines = spark.read.text(input_dir, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    numbered = with_group_position(
        lines, ["split_start", "serial"], ["path"], "line_no"
    )
    files, _ = number_rows(
        numbered.where("line_no = 1").select("path"), ["path"], "file_id"
    )

    hidden_glob = spark._jvm.org.apache.hadoop.fs.Path(input_dir, "[._]*")
    hidden_files = (
        hidden_glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
            hidden_glob
        )
        or ()
    )
    skipped = create_small_df(
        spark,
        [(status.getPath().toString(), None) for status in hidden_files],
        "path string, file_id bigint",
    )
    return lookup_join(numbered, files, ["path"]).selectExpr(
        "file_id", "int(line_no)", "line_text"
    ), files.union(skipped)


def ingest_lines(
    lines: DataFrame,
    header_mapping: Mapping[str, str],
    text_columns: Sequence[str],
    numeric_columns: Sequence[str],
) -> IngestResult:
    """Parse raw (file_id, line_no, line_text) rows into typed records and rejected lines.

    Line 1 of each file is its header, with columns in any order; ``header_mapping`` maps those names to output
    columns. Spark's CSV reader applies one header to all files and silently repairs stray quotes, which would
    shift values into the wrong columns, so each line is validated against its own file's header. A file is
    rejected unless it has every required column exactly once. Identical input rows are deduplicated.
    """
    required_columns = [*text_columns, *numeric_columns]
    lines = lines.select("file_id", "line_no", "line_text").distinct()
    tokenized = lines.withColumn("fields", _fields(col("line_text")))
    layouts = _parse_headers(
        tokenized.where("line_no = 1"), header_mapping, required_columns
    )
    rejection_reason = (
        when(
            col("positions").isNull(),
            coalesce("header_fault", lit("file has no header")),
        )
        .when(col("line_text") == "", "empty line")
        .when(col("fields").isNull(), "stray or unclosed quote")
        .when(size("fields") != col("n_fields"), "wrong number of fields")
    )
    validated = lookup_join(tokenized, layouts, ["file_id"], "left").withColumn(
        "reason", rejection_reason
    )

    is_valid = col("reason").isNull()
    selected_fields = when(
        is_valid,
        transform("positions", lambda position: _unquote(get("fields", position - 1))),
    )
    numeric_fields = F.slice("picked", len(text_columns) + 1, len(numeric_columns))
    parsed = materialize(
        validated.withColumn("picked", selected_fields).select(
            "file_id",
            "line_no",
            "reason",
            when(~is_valid, col("line_text")).alias("line_text"),
            F.slice("picked", 1, len(text_columns)).alias("texts"),
            transform(numeric_fields, lambda text: parse_number(text)).alias("numbers"),
        )
    )
    records = parsed.where(is_valid & (col("line_no") != 1)).select(
        "file_id",
        "line_no",
        *(
            expr(f"nullif(texts[{i}], '')").alias(name)
            for i, name in enumerate(text_columns)
        ),
        *(expr(f"numbers[{i}]").alias(name) for i, name in enumerate(numeric_columns)),
    )
    return IngestResult(
        records,
        parsed.where(~is_valid).select("file_id", "line_no", "reason", "line_text"),
    )


def _fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping their quotes. Return null if the line is malformed."""
    return when(
        line.rlike(RECORD_PATTERN),
        regexp_extract_all(concat(lit(","), line), lit(f",({FIELD_PATTERN})")),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _parse_headers(
    header_lines: DataFrame,
    header_mapping: Mapping[str, str],
    required_columns: Sequence[str],
) -> DataFrame:
    """Return each file's field count and either the positions of the required columns or a header error."""
    names = transform("fields", lambda field: recode(_unquote(field), header_mapping))
    headers = header_lines.select(
        "file_id", names.alias("names"), lit(list(required_columns)).alias("wanted")
    )
    invalid_columns = F.filter(
        "wanted",
        lambda name: size(F.filter("names", lambda header: header == name)) != 1,
    )
    header_error = when(
        col("names").isNull(), "header has a stray or unclosed quote"
    ).when(
        size(invalid_columns) > 0,
        concat(lit("header lacks or repeats: "), array_join(invalid_columns, ", ")),
    )
    positions = transform(
        "wanted", lambda name: array_position("names", name).cast("int")
    )
    return headers.withColumn("header_fault", header_error).select(
        "file_id",
        "header_fault",
        size("names").alias("n_fields"),
        when(col("header_fault").isNull(), positions).alias("positions"),
    )
