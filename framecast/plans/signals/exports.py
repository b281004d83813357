"""Parse and audit search-interest exports (one CSV file per term), provided as a table of raw lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecast.functions.dates import parse_date
from framecast.functions.text import to_number
from framecast.operators.dedupe import keep_first
from framecast.operators.joins import join_dimension
from framecast.sources.inputs import read_input

TIME_HEADER = "Time"
SIGNAL_PREFIX = "Trend_"

# Matches a comma and the following field, up to the next comma outside double quotes.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
_QUOTED_PATTERN = r'(?s)\A"(.*)"\z'


def parse_signal_readings(lines: DataFrame) -> DataFrame:
    """Parse readings with a valid date from all usable files, naming each signal after its file's header.

    Readings are deduplicated by signal and date, keeping the first by file name and then line number.
    """
    split_lines = _with_fields(lines)
    signal_name = F.concat(F.lit(SIGNAL_PREFIX), F.translate("second_field", " ", "_"))
    headers = split_lines.filter(
        (F.col("line_no") == 1) & (_classify_file() == "usable")
    ).select("file_name", signal_name.alias("signal_name"))
    readings = _with_reading(split_lines.filter(F.col("line_no") > 1)).dropna(
        subset="signal_date"
    )
    signal_readings = join_dimension(readings, headers, ["file_name"], "inner").select(
        "signal_name", "signal_date", "interest", "file_name", "line_no"
    )
    return keep_first(
        signal_readings, ["signal_name", "signal_date"], ["file_name", "line_no"]
    ).drop("line_no")


def audit_signal_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``verdict`` and, for usable files, counts of malformed lines."""
    is_header = F.col("line_no") == 1
    is_data = F.col("line_no") > 1
    has_date = F.col("signal_date").isNotNull()
    file_stats = (
        _with_reading(_with_fields(lines))
        .groupBy("file_name")
        .agg(
            F.max(F.when(is_header, F.col("width"))).alias("width"),
            F.max(F.when(is_header, F.col("first_field"))).alias("first_field"),
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & ~has_date).alias("bad_dates"),
            F.count_if(is_data & has_date & F.col("interest").isNull()).alias(
                "bad_values"
            ),
        )
        .withColumn("verdict", _classify_file())
    )
    is_usable = F.col("verdict") == "usable"
    error_counts = [
        F.when(is_usable, F.col(name)).alias(name)
        for name in ("bad_dates", "bad_values")
    ]
    return file_stats.select("file_name", "verdict", "data_lines", *error_counts)


def signal_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the search signals in the exported files and load them into one long-format table."""
    return parse_signal_readings(read_input(spark, data_dir, "trend_files"))


def signal_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation result and malformed line counts for each exported file."""
    return audit_signal_files(read_input(spark, data_dir, "trend_files"))


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add each line's field count and its first two fields, stripped of enclosing quotes."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "line_text"), F.lit(_FIELD_PATTERN)
    )
    return lines.withColumn("fields", fields).withColumns(
        {
            "width": F.size("fields"),
            "first_field": F.regexp_replace(F.get("fields", 0), _QUOTED_PATTERN, "$1"),
            "second_field": F.regexp_replace(F.get("fields", 1), _QUOTED_PATTERN, "$1"),
        }
    )


def _with_reading(split_lines: DataFrame) -> DataFrame:
    return split_lines.withColumns(
        {
            "signal_date": parse_date(F.col("first_field")),
            "interest": to_number(F.col("second_field")),
        }
    )


def _classify_file() -> Column:
    """Validate a file's extension and header, returning ``usable`` or the rejection reason."""
    return (
        F.when(~F.col("file_name").endswith(".csv"), "not_csv")
        .when(F.col("width").isNull(), "no_header")
        .when(F.col("width") != 2, "wrong_width")
        .when(F.col("first_field") != TIME_HEADER, "no_time_column")
        .otherwise("usable")
    )
