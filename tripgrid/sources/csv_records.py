"""Parse CSV files of fixes with columns in any order, accounting for every physical line.

A multiline CSV parser can neither split a file between tasks nor recover from a stray quote. This module instead
classifies each line independently against its file's header. A field is well-formed unless it starts with a quote that
is not closed immediately before a comma or the end of the line. The verdicts are:

- `header`: the line equals the first non-blank line of its file;
- `blank`: it is empty;
- `clean`: it contains a fix and has as many well-formed fields as the header;
- `salvaged`: it contains a fix, but a later field is missing or malformed;
- `quarantined`: anything else, with a `reason`.

Each file's delimiter is detected from its header, out of `DELIMITERS`. Any other delimiter replaces the comma in these
rules and allows decimal commas in numbers. Invalid UTF-8 is decoded as Latin-1, so that ids stay distinct.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.functions.literals import alias_columns
from tripgrid.operators.ordering import order_rows
from tripgrid.operators.spreading import skew_join, materialize_lookup_table
from tripgrid.operators.validation import (
    REJECTION_REASONS,
    VALID,
    with_validation_status,
)
from tripgrid.sources.storage import (
    COMPACT_PARQUET_OPTIONS,
    materialize,
    new_work_folder,
    write_table,
)

NEEDED_COLUMNS = ("OrderID", "TimeStamp", "lat", "lon")
DELIMITERS = (",", ";", "\t", "|")
HEADER_LINE = "header"
BLANK = "blank"
CLEAN = "clean"
SALVAGED = "salvaged"
QUARANTINED = "quarantined"
REASONS = (*REJECTION_REASONS, "broken_quote", "too_few_fields", "too_many_fields")

# Maximum size of a multiline record. Above it, the lines are not merged and keep their individual verdicts.
MAX_RECORD_BYTES = 2**24

# A field is either quoted, with inner quotes doubled, or does not start with a quote and contains no comma.
FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\n]*+)'
_NEXT_FIELD = rf"\G({FIELD}),"
_ALL_SOUND = rf"\A(?:{FIELD},)*+{FIELD}\z"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CLOSES_QUOTE = rf'\A{_QUOTED_TEXT}"(?:,|\z)'
_FITS_IN_QUOTE = rf'\A{_QUOTED_TEXT}(?:",|"?\z)'
_DECIMAL_COMMA = r"\A\s*[+-]?[0-9]+,[0-9]+(?:[eE][+-]?[0-9]+)?\s*\z"
_PLACE = ("file", "block", "serial")


class ParsingRules(NamedTuple):
    """Rules for parsing a fix. Both functions take a field's text and return null if it cannot be parsed."""

    kind_of_time: Callable[[Column], Column]
    degrees: Callable[[Column], Column]
    salvages_extra_fields: bool


@dataclass(frozen=True)
class CsvRecords:
    """Classified CSV records, materialized in shared storage.

    `rows` has each record's `file`, `n_lines`, `verdict` and `reason`; where parseable, its `order_id`, `lat`, `lon`,
    `ts` as text and `kind_of_time`; and its raw text as `line`, unless it is clean and could not end a multiline
    record. `files` has each file's `header` and `n_physical_lines`, counted in a separate pass. `blocks` has the line
    number offset of each input split.
    """

    rows: DataFrame
    files: DataFrame
    blocks: DataFrame
    rules: ParsingRules
    has_open_quotes: bool

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        location: str,
        rules: ParsingRules,
        carriage_returns: bool = False,
    ) -> "CsvRecords":
        """Read one record per line of a file, or of all files under a folder. Raise if a header lacks a column.

        Lines end with LF, or also with a bare CR if `carriage_returns` is set. Without it, files with CR line endings
        are rejected, since the whole file would be read as its header.
        """
        files = _describe_files(_read_physical_lines(spark, location, carriage_returns))
        observation = Observation()
        lines = _read_physical_lines(spark, location, carriage_returns).withColumn(
            "n_lines", F.lit(1).cast("long")
        )
        classified = _judge(lines, files, rules)
        classified = classified.observe(
            observation,
            F.count("*").alias("n_lines"),
            F.bool_and("is_sound").alias("all_sound"),
        )
        rows = write_table(
            classified,
            new_work_folder(spark, "csv"),
            "lines",
            options=COMPACT_PARQUET_OPTIONS,
        )
        n_physical = files.agg(F.sum("n_physical_lines")).first()[0] or 0
        metrics = (
            observation.get
            if n_physical
            else {"n_lines": rows.count(), "all_sound": True}
        )
        if metrics["n_lines"] != n_physical:
            raise ValueError(
                f"{location} had {n_physical} lines, but {metrics['n_lines']} were judged; did it change?"
            )
        blocks = rows.groupBy("file", "block").agg(
            F.min("serial").alias("first"), F.count("*").alias("size")
        )
        n_preceding = F.sum("size").over(
            Window.partitionBy("file").orderBy("block")
        ) - F.col("size")
        blocks = blocks.select(
            "file", "block", (n_preceding + 1 - F.col("first")).alias("shift")
        )
        return cls(rows, files, blocks, rules, not metrics["all_sound"])

    @property
    def fixes(self) -> DataFrame:
        """The clean and salvaged rows."""
        return self.rows.where(has_usable_fix())

    def quarantine(self) -> DataFrame:
        """Return each quarantined record's `file`, 1-based `line_no`, `line`, `reason`, and raw id and timestamp."""
        rows = self._numbered(self.rows.where(F.col("verdict") == QUARANTINED))
        return rows.select(
            "file", "line_no", _decode_line().alias("line"), "reason", "order_id", "ts"
        )

    def account(self) -> DataFrame:
        """Return `n_lines` and `n_trips` per `file` and `verdict`. Raise if a file's line counts do not reconcile."""
        n_trips = F.count_distinct(F.when(has_usable_fix(), F.col("order_id"))).alias(
            "n_trips"
        )
        summary = materialize(
            self.rows.groupBy("file", "verdict").agg(
                F.sum("n_lines").alias("n_lines"), n_trips
            )
        )
        totals = summary.groupBy("file").agg(F.sum("n_lines").alias("n_judged"))
        totals = self.files.select("file", "n_physical_lines").unionByName(
            totals, allowMissingColumns=True
        )
        totals = (
            totals.groupBy("file")
            .max("n_physical_lines", "n_judged")
            .toDF("file", "n_physical", "n_judged")
        )
        if (
            mismatch := totals.where(~F.col("n_physical").eqNullSafe(F.col("n_judged")))
            .fillna(0)
            .first()
        ):
            raise ValueError(
                f"{mismatch.file} has {mismatch.n_physical} lines, but its verdicts add up to {mismatch.n_judged}"
            )
        return summary

    def with_line_breaks_in_quotes(self) -> "CsvRecords":
        """Return the records with the lines spanned by each quoted field merged into one record.

        Lines are merged only if the result is well-formed and has as many fields as the header, and if at most one of
        them parses as a fix on its own. This prevents a stray quote from consuming subsequent fixes.
        """
        if not self.has_open_quotes:
            return self
        is_standalone = F.col("line").isNull()
        record_keys = ["file", "run", "record"]
        lines = materialize(
            _group_multiline_records(
                materialize(self._numbered(self.rows.where(~is_standalone)))
            )
        )
        fragments = lines.where(F.col("record").isNotNull())
        can_merge = (F.sum(F.octet_length("line") + 1) <= MAX_RECORD_BYTES) & (
            F.count_if(has_usable_fix()) <= 1
        )
        mergeable = (
            fragments.groupBy(record_keys)
            .agg(can_merge.alias("may_join"))
            .where("may_join")
        )
        text = F.array_join(
            F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
        )
        start_position = (F.min_by(name, "line_no").alias(name) for name in _PLACE[1:])
        merged = (
            skew_join(fragments, mergeable, record_keys, "left_semi")
            .groupBy(record_keys)
            .agg(*start_position, text.alias("line"), F.count("*").alias("n_lines"))
        )
        complete_records = materialize(
            _judge(merged, self.files, self.rules).where("is_complete")
        )
        unmerged_lines = skew_join(
            fragments, complete_records.select(record_keys), record_keys, "left_anti"
        )
        parts = lines.where(F.col("record").isNull()), unmerged_lines, complete_records
        rows = self.rows.where(is_standalone)
        for part in parts:
            rows = rows.union(part.select(rows.columns))
        return replace(self, rows=rows, has_open_quotes=False)

    def _numbered(self, rows: DataFrame) -> DataFrame:
        with_offsets = skew_join(rows, self.blocks, ["file", "block"])
        return with_offsets.select(
            *rows.columns, (F.col("serial") + F.col("shift")).alias("line_no")
        )


def has_usable_fix() -> Column:
    return F.col("verdict").isin(CLEAN, SALVAGED)


def _read_physical_lines(
    spark: SparkSession, location: str, carriage_returns: bool
) -> DataFrame:
    """Read each `line` with its `file`, its input split (`block`) and a `serial` that is consecutive in that split."""
    lines = spark.read.text(
        location, lineSep=None if carriage_returns else "\n", recursiveFileLookup=True
    )
    lines = lines.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
        "value",
    )
    return lines.toDF(*_PLACE, "line")


def _decode_line() -> Column:
    """Decode `line` as UTF-8, falling back to Latin-1, and strip the CR of a CRLF line ending."""
    line = F.coalesce(
        F.try_validate_utf8("line"),
        F.decode(F.col("line").cast("binary"), "ISO-8859-1"),
    )
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _redecode_utf8_field(field: Column) -> Column:
    """Restore a valid UTF-8 field when invalid bytes elsewhere made `_decode_line` fall back to Latin-1."""
    raw_field = F.when(
        ~F.is_valid_utf8("line"), F.encode(field, "ISO-8859-1").cast("string")
    )
    return F.coalesce(F.try_validate_utf8(raw_field), field)


def _swapped(text: Column, delimiter: Column) -> Column:
    """Swap commas and `delimiter` so that the comma-based patterns apply. Swapping twice restores the text."""
    pair = F.concat(delimiter, F.lit(","))
    return F.when(delimiter == ",", text).otherwise(
        F.call_function("translate", text, pair, F.reverse(pair))
    )


def _normalize_decimal_separator(field: Column) -> Column:
    has_decimal_comma = (F.col("delimiter") != ",") & field.rlike(_DECIMAL_COMMA)
    return F.when(
        has_decimal_comma, F.replace(field, F.lit(","), F.lit("."))
    ).otherwise(field)


def _split_unquoted_fields(text: Column, delimiter: Column) -> Column:
    """Split a line that contains no quotes into fields."""
    return F.coalesce(
        *(F.when(delimiter == sep, F.split(text, re.escape(sep))) for sep in DELIMITERS)
    )


def _extract_well_formed_fields(text: Column) -> Column:
    """Extract the raw fields that precede the first malformed one."""
    matched_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(_NEXT_FIELD), 1
    )
    return F.when(text.contains('"'), matched_fields).otherwise(F.split(text, ","))


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _describe_files(lines: DataFrame) -> DataFrame:
    """Build a per-file lookup of `header`, `n_physical_lines`, `delimiter`, `width` and required column indices."""
    is_header_candidate = (F.col("block") == 0) & (_decode_line() != "")
    header = F.min(
        F.when(is_header_candidate, F.struct("serial", _decode_line().alias("text")))
    )["text"]
    files = lines.groupBy("file").agg(
        header.alias("header"), F.count("*").alias("n_physical_lines")
    )
    files = files.withColumn(
        "best", F.array_max(F.array(*map(_parse_header_candidate, DELIMITERS)))
    )
    files = materialize_lookup_table(
        files.select("*", "best.delimiter", "best.width", "best.places").drop("best")
    )
    header_checks = files.select(
        "file", "places", F.col("header").rlike(r"\r[^\r]").alias("has_more_lines")
    )
    if invalid := header_checks.where(
        F.col("has_more_lines") | (F.array_min("places") < 0)
    ).first():
        if invalid.has_more_lines:
            raise ValueError(
                f"{invalid.file} ends lines with carriage returns alone; read it with `carriage_returns`"
            )
        missing = (
            name for name, index in zip(NEEDED_COLUMNS, invalid.places) if index < 0
        )
        raise ValueError(f"the header of {invalid.file} lacks {', '.join(missing)}")
    return files


def _parse_header_candidate(delimiter: str) -> Column:
    """Parse `header` with `delimiter`. Candidates rank by required columns found, then by order in `DELIMITERS`."""
    fields = _extract_well_formed_fields(_swapped(F.col("header"), F.lit(delimiter)))
    names = F.transform(fields, lambda name: F.lower(F.trim(_unquote_field(name))))
    indices = F.array(
        *(
            F.array_position(names, name.lower()).cast("int") - 1
            for name in NEEDED_COLUMNS
        )
    )
    rank = {
        "n_found": F.size(F.array_remove(indices, -1)),
        "preference": F.lit(-DELIMITERS.index(delimiter)),
    }
    return F.struct(
        *alias_columns(
            {
                **rank,
                "delimiter": F.lit(delimiter),
                "width": F.size(names),
                "places": indices,
            }
        )
    )


def _judge(lines: DataFrame, files: DataFrame, rules: ParsingRules) -> DataFrame:
    """Parse and classify each record, adding the columns of `CsvRecords.rows`, `is_sound` and `is_complete`."""
    names = [f"{name}_field" for name in NEEDED_COLUMNS]
    order_id, raw_ts, lat, lon = map(F.col, names)
    required_fields = {
        name: F.get("fields", F.col("places")[index])
        for index, name in enumerate(names)
    }
    text = F.col("text")
    delimiter = F.col("delimiter")
    is_well_formed = F.col("is_sound")
    n_fields = F.size("fields")

    def if_quoted(quoted: Column, unquoted: Column) -> Column:
        # Fast path: most lines have no quotes and are split directly, without delimiter swapping or unquoting.
        return F.when(F.col("has_quotes"), quoted).otherwise(unquoted)

    parsed = (
        skew_join(lines, files, "file")
        .withColumns(
            {"as_written": _decode_line(), "has_quotes": F.col("line").contains('"')}
        )
        .withColumn(
            "text",
            if_quoted(_swapped(F.col("as_written"), delimiter), F.col("as_written")),
        )
        .withColumn(
            "fields",
            if_quoted(
                _extract_well_formed_fields(text),
                _split_unquoted_fields(text, delimiter),
            ),
        )
        .withColumn("is_sound", if_quoted(text.rlike(_ALL_SOUND), F.lit(True)))
        .transform(_add_codegen_boundary)
        .withColumns(
            {
                **required_fields,
                "is_complete": is_well_formed & (n_fields == F.col("width")),
            }
        )
        .withColumns(
            {
                name: if_quoted(
                    _swapped(_unquote_field(F.col(name)), delimiter), F.col(name)
                )
                for name in names
            }
        )
        .withColumns(
            dict(
                zip(
                    names,
                    [
                        _redecode_utf8_field(order_id),
                        *map(_normalize_decimal_separator, (raw_ts, lat, lon)),
                    ],
                )
            )
        )
        .transform(_add_codegen_boundary)
        .withColumns(
            {
                "kind_of_time": rules.kind_of_time(raw_ts),
                "lat": rules.degrees(lat),
                "lon": rules.degrees(lon),
            }
        )
        .withColumns(
            {"order_id": F.nullif(order_id, F.lit("")), "ts": F.col("kind_of_time")}
        )
    )
    has_extra_fields = n_fields + (~is_well_formed).cast("int") > F.col("width")
    reason = (
        F.when(
            n_fields <= F.array_max("places"),
            F.when(is_well_formed, "too_few_fields").otherwise("broken_quote"),
        )
        .when(
            has_extra_fields & F.lit(not rules.salvages_extra_fields), "too_many_fields"
        )
        .otherwise(F.nullif("verdict", F.lit(VALID)))
    )
    verdict = (
        F.when(text == "", BLANK)
        .when(F.col("as_written") == F.col("header"), HEADER_LINE)
        .when(F.col("reason").isNotNull(), QUARANTINED)
        .otherwise(F.when(F.col("is_complete"), CLEAN).otherwise(SALVAGED))
    )
    derived_columns = {
        "line": F.when(
            (F.col("verdict") != CLEAN)
            | F.col("has_quotes") & text.rlike(_CLOSES_QUOTE),
            F.col("line"),
        ),
        "reason": F.when(F.col("verdict") == QUARANTINED, F.col("reason")),
        "ts": raw_ts,
    }
    passthrough_columns = [
        "verdict",
        "order_id",
        "kind_of_time",
        "lat",
        "lon",
        "delimiter",
        "is_sound",
        "is_complete",
    ]
    classified = (
        with_validation_status(parsed)
        .withColumn("reason", reason)
        .withColumn("verdict", verdict)
    )
    return classified.select(
        *lines.drop("line").columns,
        *alias_columns(derived_columns),
        *passthrough_columns,
    )


def _add_codegen_boundary(rows: DataFrame) -> DataFrame:
    """Pass rows through a no-op generator so codegen starts a new method. The JVM does not JIT-compile long ones."""
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def _group_multiline_records(lines: DataFrame) -> DataFrame:
    """Number each `run` of possible continuation lines, and within it each `record` bounded by unbalanced quotes."""
    lagged = order_rows(lines, ["file"], ["line_no"]).with_previous()
    fits_in_quotes = _swapped(_decode_line(), F.col("delimiter")).rlike(_FITS_IN_QUOTE)
    is_continuation = (
        F.col("line_no").eqNullSafe(F.col("prev_line_no") + 1) & fits_in_quotes
    )
    runs = lagged.with_running_total("run", ~is_continuation)
    has_odd_quotes = (F.regexp_count("line", F.lit('"')) % 2 == 1) & (
        is_continuation | ~F.col("is_sound")
    )
    runs = materialize(
        runs.rows.select(*lines.columns, "run", has_odd_quotes.alias("is_odd"))
    )
    with_odd_counts = (
        order_rows(runs, ["file", "run"], ["line_no"])
        .with_running_total("n_odd", F.col("is_odd"))
        .rows
    )
    record_id = F.when(
        F.col("is_odd") | (F.col("n_odd") % 2 == 1), F.shiftright(F.col("n_odd") + 1, 1)
    )
    return with_odd_counts.select(*lines.columns, "run", record_id.alias("record"))
