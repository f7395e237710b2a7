"""Batch and streaming readers for landing files, with source file lineage on every row."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    from_csv,
    from_json,
    get,
    left,
    length,
    lit,
    posexplode,
    replace,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from salestrata.functions.delimited import (
    field_text,
    is_blank,
    split_fields,
    strip_bom,
)
from salestrata.functions.evaluation import prevent_filter_pushdown
from salestrata.functions.inference import infer_type, try_parse_integer, type_rank
from salestrata.functions.numbers import parse_bigint, parse_double
from salestrata.schemas import LANDING_COLUMNS, LANDING_HEADERS, LANDING_SCHEMA
from salestrata.storage import files

log = logging.getLogger(__name__)

# A large file may be delivered in parts, as `landing_file=<name>/part=<number>/<any file>`.
PARTS_FOLDER = "landing_file"

# Spark estimates the cost of opening a file at 4 MB. Parsing text costs far more per byte than
# that assumes, so by default the largest files would all be packed into one task.
TEXT_SCAN_CONF = {"spark.sql.files.openCostInBytes": "256k"}

# Struct column that is populated instead of the data columns when a line can't be parsed.
PARSE_ERROR_COLUMN = "flaw"

_CSV_DIALECT = {"escape": '"'}
# By default, a file stream ignores files that are a week older than the newest it has seen.
_NO_FILE_EXPIRY_OPTIONS = {"maxFileAge": "365000d"}
_JSON_SCHEMA = StructType(
    [
        StructField(header, field.dataType)
        for header, field in zip(LANDING_HEADERS, LANDING_SCHEMA, strict=True)
    ]
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class Landing:
    """Options for reading landing files. A ``.json`` pattern selects JSON; any other selects CSV.

    CSV fields map to the declared columns by position. ``infer_schema`` takes column names from the
    header and infers types from all values, which needs a second pass and drops leading zeros.
    ``multi_line`` allows line breaks in quoted fields, but makes files non-splittable.
    ``full_paths`` adds ``source_path`` to distinguish same-named files in different folders.
    """

    folder: str
    pattern: str = "*.csv"
    infer_schema: bool = False
    multi_line: bool = False
    full_paths: bool = False

    @property
    def lineage(self) -> list[str]:
        return ["source_file", "source_path"] if self.full_paths else ["source_file"]

    @property
    def glob(self) -> str:
        return f"{self.folder}/{self.pattern}"

    @property
    def holds_json(self) -> bool:
        return self.pattern.endswith(".json")


def _unescape(name: Column) -> Column:
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name)


def _with_source_columns(df: DataFrame) -> DataFrame:
    """Derive the decoded name and full path of the source file, multipart or not, from ``_path``."""
    prefix = f"{PARTS_FOLDER}="
    tail = col("_tail")
    is_multipart = tail.startswith(prefix)
    folder_name = substr(substring_index(tail, "/", 1), lit(len(prefix) + 1))
    name = when(is_multipart, folder_name).otherwise(substring_index(tail, "/", -1))
    # Spark URI-encodes every path, so a name in a partition folder is encoded twice.
    source_file = when(is_multipart, _unescape(col("_name"))).otherwise(col("_name"))
    relative_path = when(is_multipart, tail).otherwise(substring_index(tail, "/", -1))
    folder = _unescape(left("_path", length("_path") - length(relative_path)))
    return (
        df.withColumn("_tail", substring_index("_path", "/", -3))
        .withColumn("_name", name)
        .withColumn("_name", _unescape(col("_name")))
        .withColumn("source_file", source_file)
        .withColumn("source_path", concat(folder, "source_file"))
        .drop("_tail", "_name")
    )


def _with_path(df: DataFrame) -> DataFrame:
    return df.withColumn("_path", col("_metadata.file_path"))


def _list_landing_paths(spark: SparkSession, landing: Landing) -> list[str]:
    """Return the paths to load, or an empty list if no file matches. Raise on a missing folder."""
    if files.glob_exists(spark, landing.glob):
        return [landing.glob]
    if not files.exists(spark, landing.folder):
        raise FileNotFoundError(f"there is no landing folder {landing.folder}")
    log.warning("no file matches %s", landing.glob)
    return []


def _read_non_blank_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    lines_df = reader.text(paths, recursiveFileLookup=True)
    return _with_path(lines_df).filter(~is_blank(col("value")))


def _is_header() -> Column:
    """Flag the first line read from each file.

    Spark's CSV reader can skip headers, but it also drops lines of only tabs or control characters,
    and no built-in function can access the previous row without a shuffle. The UDF receives just
    one hash per line; the text stays in the JVM.
    """

    def is_first_in_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = None
        for batch in batches:
            split_ids = batch.to_numpy()
            yield pa.array(
                np.append(split_ids[0] != previous_id, split_ids[1:] != split_ids[:-1])
            )
            previous_id = split_ids[-1]

    block_start = col("_metadata.file_block_start")
    is_first_udf = arrow_udf(is_first_in_split, "boolean").asNondeterministic()
    return is_first_udf(xxhash64("_path", block_start)) & (block_start == 0)


def _read_csv_fields(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    landing: Landing,
    num_fields: int,
) -> DataFrame:
    """Read each record's first ``num_fields`` fields as strings, followed by lineage columns."""
    schema = StructType(
        [StructField(f"field_{i}", StringType()) for i in range(num_fields)]
    )
    if landing.multi_line:
        options = {"header": True, "multiLine": True, "recursiveFileLookup": True}
        records_df = _with_path(
            reader.schema(schema).csv(paths, **_CSV_DIALECT, **options)
        )
    else:
        lines_df = _read_non_blank_lines(reader, paths).withColumn(
            "_is_header", _is_header()
        )
        record = from_csv("value", schema.simpleString(), _CSV_DIALECT).alias("record")
        parsed_df = lines_df.filter(~col("_is_header")).select(record, "_path")
        records_df = parsed_df.select("record.*", "_path")
    return _with_source_columns(records_df).select(*schema.names, *landing.lineage)


def cast_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast the two numeric landing columns; invalid values become null."""
    return df.withColumns(
        {
            "row_id": parse_bigint(col("row_id")),
            "sales_amount": parse_double(col("sales_amount")),
        }
    )


def _read_with_declared_schema(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str], landing: Landing
) -> DataFrame:
    raw_df = _read_csv_fields(reader, paths, landing, len(LANDING_COLUMNS))
    return cast_numeric_columns(raw_df.toDF(*LANDING_COLUMNS, *landing.lineage))


def _read_first_header(spark: SparkSession, paths: list[str]) -> list[str] | None:
    """Return the column names from the first header in path order. Later files aren't opened."""
    files_df = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    paths_df = (
        _with_source_columns(_with_path(files_df))
        .orderBy("source_path", "_path")
        .select("_path")
    )
    lines_df = _read_non_blank_lines(spark.read, paths)
    column_names = transform(split_fields(strip_bom(col("value"))), field_text)
    for (path,) in paths_df.toLocalIterator():
        if header := lines_df.filter(col("_path") == path).select(column_names).first():
            return header[0]
    return None


def _read_with_inferred_schema(
    spark: SparkSession, paths: list[str], landing: Landing, header: list[str]
) -> DataFrame:
    raw_df = _read_csv_fields(spark.read, paths, landing, len(header))
    fields = raw_df.columns[: len(header)]
    value = col("value")
    values_df = raw_df.select(posexplode(array(*fields)).alias("at", "value"))
    ranked_df = values_df.withColumn("integer", try_parse_integer(value))
    ranked_df = ranked_df.withColumn("rank", type_rank(value, col("integer")))
    types = dict(ranked_df.groupBy("at").agg(infer_type("rank")).collect())
    typed_columns = [
        col(field).cast(types.get(i, "string")) for i, field in enumerate(fields)
    ]
    column_names = [name or f"column_{i + 1}" for i, name in enumerate(header)]
    return raw_df.select(*typed_columns, *landing.lineage).toDF(
        *column_names, *landing.lineage
    )


def read_csv(spark: SparkSession, landing: Landing) -> DataFrame:
    """Read CSV files into one row per non-blank line, skipping each file's header.

    Missing fields are null and extra fields are dropped. An unclosed quote ends at the line break.
    """
    paths = _list_landing_paths(spark, landing)
    if landing.infer_schema and paths and (header := _read_first_header(spark, paths)):
        return _read_with_inferred_schema(spark, paths, landing, header)
    return _read_with_declared_schema(spark.read, paths, landing)


def stream_csv(
    spark: SparkSession, landing: Landing, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as ``read_csv``, processing each file once regardless of its age."""
    reader = spark.readStream.options(**_NO_FILE_EXPIRY_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _read_with_declared_schema(reader, landing.glob, landing)


def _line_sentinel(line: Column) -> Column:
    return xxhash64(line).cast("string")


def _is_single_json_value(line: Column) -> Column:
    """Check whether a line is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, wrap the
    line in an array with a sentinel it can't contain, and check that the sentinel is parsed second.
    """
    wrapped = concat(lit("["), line, lit(',"'), _line_sentinel(line), lit('"]'))
    return get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1).eqNullSafe(
        _line_sentinel(line)
    )


def _with_json_record(lines_df: DataFrame) -> DataFrame:
    """Parse each line into ``record``, which is null unless the line is a single JSON object.

    Valid lines are parsed only once, with a sentinel appended. The rest are parsed again to
    distinguish type mismatches from malformed JSON.
    """
    line = col("value")
    items = col("framed.items")
    item_schema = StructType([*_JSON_SCHEMA, StructField("mark", StringType())])
    wrapper_schema = (
        StructType().add("items", ArrayType(item_schema)).add("error", StringType())
    )
    wrapped = concat(
        lit('{"items":['), line, lit(',{"mark":"'), _line_sentinel(line), lit('"}]}')
    )
    parsed = from_json(
        wrapped,
        wrapper_schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"},
    )
    is_valid = col("framed.error").isNull() & (
        get(items, 1)["mark"] == _line_sentinel(line)
    )
    record = (
        when(~line.rlike(r"\A\s*\{"), None)
        .when(is_valid, get(items, 0).dropFields("mark"))
        .when(
            _is_single_json_value(line),
            from_json(line, _JSON_SCHEMA, _STRICT_JSON_OPTIONS),
        )
    )
    parsed_df = lines_df.withColumn("framed", prevent_filter_pushdown(parsed))
    return parsed_df.withColumn("record", prevent_filter_pushdown(record))


def read_json(spark: SparkSession, landing: Landing) -> DataFrame:
    """Read JSON Lines files into one row per non-blank line.

    Keys are matched to the declared headers. A value of the wrong type becomes null and its row is
    kept. If a line is not a single object, ``flaw`` holds its ``source_file`` and ``line_text``.
    """
    lines_df = _with_source_columns(
        _with_json_record(
            _read_non_blank_lines(spark.read, _list_landing_paths(spark, landing))
        )
    )
    error = struct(*landing.lineage, col("value").alias("line_text"))
    df = lines_df.select(
        "record.*", *landing.lineage, when(col("record").isNull(), error)
    )
    return df.toDF(*LANDING_COLUMNS, *landing.lineage, PARSE_ERROR_COLUMN)
