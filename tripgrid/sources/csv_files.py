"""Deliveries: CSV files of fixes with the header `OrderID,TimeStamp,lat,lon,device`, checked line by line."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tripgrid.functions.measures import floor_div, from_epoch_seconds
from tripgrid.operators.validation import FIX_COLUMNS, has_valid_coordinates
from tripgrid.settings import SLICE_ROWS
from tripgrid.sources.csv_records import FIELD, NEEDED_COLUMNS, CsvRecords, ParsingRules

DELIVERY_COLUMNS = (*NEEDED_COLUMNS, "device")
HEADER = ",".join(DELIVERY_COLUMNS)
DELIVERY_SCHEMA = ", ".join(f"{name} string" for name in DELIVERY_COLUMNS)

_FIVE_FIELDS_PATTERN = rf"\A{FIELD}(?:,{FIELD}){{4}}\z"
_EPOCH_SECONDS_PATTERN = r"\A[0-9]{1,10}\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_PLAIN_LINE_PATTERN = (
    r"\A[\w.-]++,[0-9]{1,10}+(?:,-?[0-9]++(?:\.[0-9]++)?){2},[\w .-]*+\z"
)
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_malformed_deliveries(
    spark: SparkSession, location: str, carriage_returns: bool = False
) -> tuple[CsvRecords, DataFrame]:
    """Read deliveries with columns in any order. Return the classified lines and the clean and salvaged fixes."""
    rules = ParsingRules(
        kind_of_time=lambda text: F.when(text.rlike(_EPOCH_SECONDS_PATTERN), "seconds"),
        degrees=lambda text: F.when(
            text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast("double")
        ),
        salvages_extra_fields=False,
    )
    records = CsvRecords.read(spark, location, rules, carriage_returns)
    fixes = records.fixes.withColumn(
        "ts", from_epoch_seconds(F.col("ts").cast("bigint"))
    )
    return records, fixes.select(*FIX_COLUMNS)


def extract_file_id(file_path: Column) -> Column:
    """Extract the id from a `file_id=<number>` folder in the path, or null if there is none."""
    return F.regexp_extract(file_path, r"/file_id=(-?[0-9]+)/", 1).try_cast("bigint")


def read_deliveries(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read and validate (see `validate_lines`) all files under `folder`, using `spark.read` or `spark.readStream`.

    Each line has its `file`, and a `file_id` if that path contains a `file_id=<number>` folder.
    """
    # Read whole lines and split them afterwards, so a malformed line keeps its raw text and cannot corrupt the next.
    lines = reader.csv(
        folder,
        schema="line string, unsplit string",
        header=True,
        sep="\x1f",
        quote="",
        lineSep="\n",
        columnNameOfCorruptRecord="unsplit",
        recursiveFileLookup=True,
    )
    file_path = F.col("_metadata.file_path")
    return validate_lines(
        lines.select(
            file_path.alias("file"),
            extract_file_id(file_path).alias("file_id"),
            F.rtrim(F.coalesce("unsplit", "line"), F.lit("\r")).alias("line"),
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into typed `FIX_COLUMNS` and add a rejection `reason`, which is null for valid lines.

    Blank lines and repeated headers are dropped. Fields are never trimmed.
    """

    def matches(name: str, pattern: str) -> Column:
        return F.coalesce(F.col(name).rlike(pattern), F.lit(False))

    # Fast path: most lines are unquoted and well-formed, so one regex replaces the CSV parser and the format checks.
    parts = F.when(F.col("line").rlike(_PLAIN_LINE_PATTERN), F.split("line", ","))
    is_plain = F.col("_parts").isNotNull()
    plain_fields = F.struct(
        *(
            F.get("_parts", index).alias(name)
            for index, name in enumerate(DELIVERY_COLUMNS)
        )
    )
    fields = F.when(is_plain, plain_fields).otherwise(
        F.from_csv("line", DELIVERY_SCHEMA, {"escape": '"'})
    )
    is_header = F.concat_ws(",", *DELIVERY_COLUMNS) == HEADER
    rejection_reason = (
        F.when(is_plain, None)
        .when(~matches("line", _FIVE_FIELDS_PATTERN), "not_five_fields")
        .when(is_header, "header")
        .when(F.coalesce(F.col("OrderID") == "", F.lit(True)), "no_id")
        .when(~matches("TimeStamp", _EPOCH_SECONDS_PATTERN), "bad_time")
        .when(
            ~matches("lat", _PLAIN_DECIMAL_PATTERN)
            | ~matches("lon", _PLAIN_DECIMAL_PATTERN),
            "bad_position",
        )
    )
    typed_fields = F.struct(
        F.col("OrderID").alias("order_id"),
        F.when(
            F.length("TimeStamp") <= 10,
            from_epoch_seconds(F.col("TimeStamp").try_cast("bigint")),
        ).alias("ts"),
        *(F.col(axis).try_cast("double").alias(axis) for axis in ("lat", "lon")),
        rejection_reason.alias("reason"),
    )
    # Generators block predicate pushdown, which would make downstream filters parse each line again.
    return (
        lines.where(F.trim("line") != "")
        .withColumn("_parts", parts)
        .select("*", F.inline(F.array(fields)))
        .select(*lines.columns, F.inline(F.array(typed_fields)))
        .where(~F.col("reason").eqNullSafe("header"))
        .withColumn(
            "reason",
            F.coalesce("reason", F.when(~has_valid_coordinates(), "out_of_range")),
        )
    )


def select_valid_fixes(validated_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `extra_columns` and the fix columns from every valid line."""
    return validated_lines.where(F.col("reason").isNull()).select(
        *extra_columns, *FIX_COLUMNS
    )


def restore_deliveries(archive: DataFrame, folder: str) -> None:
    """Rebuild CSV files from archived lines (`file_id`, `line_no`, `raw_line`) and append them, gzipped, to `folder`.

    A large delivery is written as several parts, each with a header, so that no task has to write or read all of it.
    """
    lines = archive.withColumn(
        "part", floor_div(F.col("line_no"), SLICE_ROWS.get(archive.sparkSession))
    )
    part_starts = lines.groupBy("file_id", "part").agg(
        F.min(F.struct("line_no", "raw_line")).alias("first")
    )
    is_later_part = F.col("part") > F.min("part").over(Window.partitionBy("file_id"))
    headers = (
        part_starts.withColumn(
            "lacks_header", is_later_part | (F.trim("first.raw_line") == "")
        )
        .where("lacks_header")
        .select(
            "file_id",
            "part",
            (F.col("first.line_no") - 1).alias("line_no"),
            F.lit(HEADER).alias("raw_line"),
        )
    )
    parts = lines.unionByName(headers).repartition("file_id", "part")
    sorted_lines = parts.sortWithinPartitions("file_id", "part", "line_no").drop(
        "line_no"
    )
    sorted_lines.write.mode("append").options(**_GZIP_OPTIONS).partitionBy(
        "file_id", "part"
    ).text(folder)
