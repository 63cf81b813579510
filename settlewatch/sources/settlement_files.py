"""Read settlement files from a source and export settlements in the exchange format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch import schemas
from settlewatch.feeds import WIRE_TIME_OPTIONS
from settlewatch.sources.endpoint import Endpoint
from settlewatch.sources.landing import (
    LandingFolder,
    read_files,
    prepare_readable_files,
)
from settlewatch.sources.location import Location
from settlewatch.sources.scratch import create_scratch_folder

SettlementSource = LandingFolder | Endpoint
"""A landing folder of raw files, or a recording of their lines in the ``SETTLEMENT_LINES`` schema."""

_LANDING = "landing"
# RFC 4180 with a header. By default Spark escapes with a backslash and trims whitespace on write.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_lines(
    spark: SparkSession, source: SettlementSource, file_filter: Column | None = None
) -> DataFrame:
    """Read the lines of the source's current files. ``file_filter`` is an optional predicate on ``file_name``."""
    file_filter = F.lit(True) if file_filter is None else file_filter
    if isinstance(source, Endpoint):
        return source.read(spark, schemas.SETTLEMENT_LINES).filter(file_filter)
    return read_files(
        spark.createDataFrame(
            prepare_readable_files(
                source.files(spark).filter(file_filter), create_scratch_folder(spark)
            )
        )
    )


def describe_source(spark: SparkSession, source: SettlementSource) -> str:
    """Return the source's format and path for batch reports. Other options are omitted as they may contain secrets."""
    source_format, path = (
        (source.format, source.options["path"])
        if isinstance(source, Endpoint)
        else (_LANDING, source.path)
    )
    return f"{source_format} {Location(spark, path).qualified().path}"


def parse_source_description(description: str) -> SettlementSource:
    """Parse the output of :func:`describe_source` back into a source."""
    source_format, _, path = description.partition(" ")
    return (
        LandingFolder(path)
        if source_format == _LANDING
        else Endpoint(source_format, {"path": path})
    )


def export_settlements(settlements_df: DataFrame, folder: str) -> None:
    """Write settlements as CSV files with header rows. The folder must not already exist."""
    writer = settlements_df.select(schemas.SETTLEMENT.names).write
    writer.options(**_CSV_OPTIONS, **WIRE_TIME_OPTIONS).csv(folder)


def read_exported_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported files with every field as a string, as a recipient would see them."""
    string_schema = schemas.struct_of(
        **dict.fromkeys(schemas.SETTLEMENT.names, schemas.STRING)
    )
    return (
        spark.read.schema(string_schema)
        .options(**_CSV_OPTIONS, multiLine="true", lineSep="\n")
        .csv(folder)
    )
