"""CSV at the edges: header files read with declared schemas, written in parallel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftwise.functions.conform import conform
from draftwise.functions.materialize import computed_once


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read header CSV files.

    Without a schema every column stays a string, which keeps leading zeros of
    trait strings and exact long ids. Rows with extra trailing fields (a row
    ending in a comma) are read in permissive mode rather than dropped.
    """
    reader = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path_or_glob: str) -> DataFrame:
    """Read header CSV files and infer column types; a missing path raises."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path_or_glob)


def read_id_column(spark: SparkSession, path: str, index: int, as_long: bool = False) -> DataFrame:
    """One column of a header CSV, picked by position, cast to int (or long).

    Values that are not integers become null instead of failing the read.
    """
    df = read_csv(spark, path)
    name = df.columns[index]
    target = "bigint" if as_long else "int"
    return df.selectExpr(f"try_cast(`{name}` AS {target}) AS `{name}`")


# A field after its comma: quoted, with quotes doubled or escaped inside, or plain.
_FIELD = r'(?s),(?:"(?:[^"\\]++|""|\\.)*+"|[^,"][^,]*+|)(?=,|\z)'


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields``, the values of each line; null where its quotes don't match."""
    text = F.when(F.col("line").startswith("\ufeff"), F.substring("line", 2, 2**31 - 1)).otherwise(F.col("line"))
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(0))
    unquoted = lambda f: F.regexp_replace(F.regexp_extract(f, '(?s)"(.*)"', 1), r'""|\\"', '"')
    value = lambda f: F.when(f.startswith(',"'), unquoted(f)).otherwise(F.substring(f, 2, 2**31 - 1))
    quoted = F.when(F.concat_ws("", raw) == F.concat(F.lit(","), text), F.transform(raw, value))
    return computed_once(lines, F.when(F.col("line").contains('"'), quoted).otherwise(F.split(text, ",", -1)).alias("_fields"))


def _holds(text: Column, columns: dict[str, tuple[str, str]]) -> Column:
    """Whether a text holds all names in lower case, as every header does; few other lines do, so few are taken apart."""
    parts = {part for source, _ in columns.values() for part in source.lower().split('"')}
    return reduce(Column.__and__, [text.contains(part) for part in sorted(parts)])


def read_typed_csv(spark: SparkSession, paths: list[str], columns: dict[str, tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Read header CSV files as typed rows, and set damaged lines aside.

    ``columns`` gives ``{target: (name in the header, type)}``. Each file has a
    header of its own, whose names may come in any order and letter case. A line
    is sound if it has as many fields as the header, or one empty field more,
    and each wanted field is empty (null) or reads fully as its type. Returns
    the sound rows, with the file they are from in ``source_file``, and the
    damaged lines: ``source_file, line, reason``. Fields hold no line ends.
    """
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))
    lines = lines.where("line != ''")
    names = F.transform("_fields", lambda f: F.lower(F.trim(f)))
    wanted = F.array(*[F.lit(source.lower()) for source, _ in columns.values()])
    is_header = _holds(F.lower("line"), columns) & F.coalesce(F.size(F.array_except(wanted, names)) == 0, F.lit(False))

    # One row per file, so every task gets them all and the lines of a file stay spread.
    headers = _with_fields(lines.where(_holds(F.lower("line"), columns))).where(is_header).groupBy("source_file").agg(F.min(names).alias("_names"))
    places = [F.array_position("_names", source.lower()).cast("int").alias(f"_at_{i}") for i, (source, _) in enumerate(columns.values())]
    headers = headers.select("source_file", F.size("_names").alias("_width"), *places)
    rows = _with_fields(lines).where(~is_header).join(F.broadcast(headers), "source_file", "left")

    width, found = F.col("_width"), F.size("_fields")
    one_more = (found == width + 1) & (F.element_at("_fields", -1) == "")
    at = {source: F.col(f"_at_{i}") for i, (source, _) in enumerate(columns.values())}
    field = lambda source: F.nullif(F.get("_fields", at[source] - 1), F.lit(""))
    bad_values = [
        F.when(field(source).isNotNull() & field(source).try_cast(kind).isNull(), F.lit(f"bad_value:{name}"))
        for name, (source, kind) in columns.items()
    ]
    reason = (
        F.when(width.isNull(), F.lit("no_header"))
        .when(F.col("_fields").isNull(), F.lit("bad_quotes"))
        .when((found != width) & ~one_more, F.concat(found, F.lit("_fields_instead_of_"), width))
        .otherwise(F.coalesce(*bad_values))
    )
    rows = rows.withColumn("reason", reason)
    sound = rows.where("reason IS NULL").select("source_file", *[field(source).alias(source) for source, _ in columns.values()])
    return conform(sound, {**columns, "source_file": ("source_file", "string")}), rows.where("reason IS NOT NULL").select("source_file", "line", "reason")


def write_csv(df: DataFrame, path: str, single_file: bool = False, order_by: list[str] | None = None) -> None:
    """Write header CSV with standard quoting, keeping outer spaces of values.
    Fails when ``path`` already exists.

    Parts are written in parallel. ``order_by`` range-partitions and sorts the
    rows so that the part files, read in name order, hold the rows in that
    order; ``single_file`` is for small results only.
    """
    if order_by:
        df = df.repartitionByRange(1 if single_file else df.sparkSession.sparkContext.defaultParallelism,
                                   *order_by).sortWithinPartitions(*order_by)
    elif single_file:
        df = df.coalesce(1)
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
