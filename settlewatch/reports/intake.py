"""Raw input audits: missing messages, payload schema drift and settlement file anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from settlewatch import schemas
from settlewatch.feeds import SETTLEMENTS
from settlewatch.functions.numbers import sum_amounts, or_zero
from settlewatch.functions.parsing import parse_json
from settlewatch.functions.times import seconds_between, utc_date
from settlewatch.operators.ingest import (
    in_csv_file,
    is_data_line,
    parse_settlement_lines,
)
from settlewatch.operators.ordering import (
    SLICE_WIDTH,
    with_row_number,
    with_previous_row,
)
from settlewatch.operators.validation import is_quarantined
from settlewatch.sources.scratch import materialize

SETTLEMENT_HEADER = ",".join(schemas.SETTLEMENT.names)


def missing_offsets(messages: DataFrame, slice_width: int = SLICE_WIDTH) -> DataFrame:
    """Find offset gaps between consecutive messages in each partition."""
    with_previous = with_previous_row(
        messages.select("msg_partition", "msg_offset", "msg_timestamp"),
        keys=["msg_partition"],
        order=["msg_offset"],
        columns=["msg_offset", "msg_timestamp"],
        slice_by=F.expr(f"msg_offset DIV {slice_width}"),
    )
    return with_previous.filter("msg_offset > previous.msg_offset + 1").selectExpr(
        "msg_partition",
        "previous.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - previous.msg_offset - 1 AS missing_count",
        "previous.msg_timestamp AS time_before",
        "msg_timestamp AS time_after",
    )


def compute_lag_by_partition(messages: DataFrame) -> DataFrame:
    """Compute ingestion lag and share of daily traffic per broker partition and arrival date."""
    lag = seconds_between("msg_timestamp", "ingested_time")
    daily_total = F.sum("message_count").over(Window.partitionBy("arrival_date"))
    return (
        messages.groupBy(
            "msg_partition", utc_date("msg_timestamp").alias("arrival_date")
        )
        .agg(
            F.count("*").alias("message_count"),
            F.avg(lag).alias("mean_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
        .withColumn("traffic_share", F.col("message_count") / daily_total)
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level fields of well-formed payloads, with counts and first and last seen times.

    Fields not declared in the schema are included. Most payloads share the same structure, so they
    are aggregated by structure before the fields are exploded.
    """
    structure_counts = materialize(
        messages.selectExpr(
            "try_validate_utf8(string(msg_value)) AS text", "msg_timestamp"
        )
        .withColumn(
            "payload", parse_json("text", MapType(schemas.STRING, schemas.STRING))
        )
        .selectExpr(
            "map_keys(payload) AS names",
            "transform(map_values(payload), value -> value IS NULL) AS nulls",
            "msg_timestamp",
        )
        .groupBy("names", "nulls")
        .agg(
            F.count("*").alias("n"),
            F.min("msg_timestamp").alias("first"),
            F.max("msg_timestamp").alias("last"),
        )
    ).filter("names IS NOT NULL")
    well_formed_count = structure_counts.agg(F.sum("n")).scalar()
    # A payload may contain duplicate keys. Use the last value.
    is_null = F.expr(
        "element_at(nulls, -int(array_position(reverse(names), field_name)))"
    )
    return (
        structure_counts.withColumn("field_name", F.explode(F.array_distinct("names")))
        .groupBy("field_name")
        .agg(
            F.col("field_name").isin(schemas.PAYLOAD.names).alias("declared"),
            F.sum("n").alias("message_count"),
            F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("null_count"),
            (well_formed_count - F.sum("n")).alias("absent_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def profile_rescued_patterns(settlements_bronze: DataFrame) -> DataFrame:
    """Profile rescued values by column and pattern, where ``9`` is a run of digits and ``a`` a run of letters.

    For example, ``30/01/2024`` has the pattern ``9/9/9``, so each row represents one format used by a sender.
    """
    rescued = F.from_json("rescued_data", MapType(schemas.STRING, schemas.STRING))
    pattern = F.regexp_replace(F.regexp_replace("text", r"\p{L}+", "a"), r"\d+", "9")
    return (
        settlements_bronze.filter("rescued_data IS NOT NULL")
        .select(F.explode(rescued).alias("column_name", "text"), "landed_at")
        .filter(F.col("column_name").isin(schemas.SETTLEMENT.names))
        .groupBy("column_name", pattern.alias("shape"))
        .agg(
            F.count("*").alias("value_count"),
            F.min("text").alias("example"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
    )


def file_controls(lines: DataFrame, slice_width: int = SLICE_WIDTH) -> DataFrame:
    """Compute control totals for each file and identify the original of each duplicate file."""
    is_header = (F.col("line_no") == 1) & (F.col("line_text") == SETTLEMENT_HEADER)
    file_metadata = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), F.bool_or(is_header).alias("header_ok")
    )
    totals = (
        parse_settlement_lines(lines, csv_only=False)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("data_lines"),
            F.count("rescued_columns").alias("rescued_lines"),
            F.count_if(is_quarantined(SETTLEMENTS)).alias("rejected_lines"),
            sum_amounts("settlement_amount").alias("total_amount"),
        )
    )
    files = materialize(
        file_metadata.join(totals, "file_name", "left").join(
            _fingerprint_files(lines, slice_width), "file_name", "left"
        )
    )
    originals = files.groupBy("content").agg(
        F.min_by("file_name", F.struct("landed_at", "file_name")).alias("original")
    )
    return files.join(originals, "content", "left").select(
        "file_name",
        "landed_at",
        in_csv_file().alias("is_csv"),
        "header_ok",
        *[or_zero(name).alias(name) for name in totals.columns[1:]],
        F.expr("nullif(original, file_name) AS copy_of"),
    )


def _fingerprint_files(lines: DataFrame, slice_width: int) -> DataFrame:
    """Compute an order-sensitive 128-bit fingerprint of each file's data lines.

    Each line is hashed with its rank and the hashes are XORed, so no task has to collect a whole file.
    """
    hashed = lines.filter(is_data_line()).selectExpr(
        "file_name",
        "line_no",
        "xxhash64(1, line_text) AS low",
        "xxhash64(2, line_text) AS high",
    )
    ranked = with_row_number(
        hashed,
        ["file_name"],
        ["line_no"],
        "rank",
        slice_by=F.expr(f"line_no DIV {slice_width}"),
    )
    hash_parts = [
        F.bit_xor(F.xxhash64(part, "rank")).alias(part) for part in ("low", "high")
    ]
    return ranked.groupBy("file_name").agg(F.struct(*hash_parts).alias("content"))
