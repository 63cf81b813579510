"""Parquet encoding settings. They affect only read and write performance, never the stored values."""

from pyspark.sql import SparkSession

_TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"
_MICROS = "TIMESTAMP_MICROS"
_ID_COLUMNS = (
    "txn_id",
    "payment_txn_id",
    "settlement_txn_id",
    "msg_key",
    "rrn",
    "settlement_rrn",
)

WRITE_OPTIONS = {
    # Snappy only removes repeated sequences, so it barely compresses IDs and amounts. Zstd level 1 is about as fast.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # ID columns have high cardinality, so every file would build a dictionary only to discard it.
    **{f"parquet.enable.dictionary#{name}": "false" for name in _ID_COLUMNS},
    # Size statistics are collected per value, and Spark never reads them.
    "parquet.size.statistics.enabled": "false",
}
# For raw, unparsed text. Small row groups let Spark split a file across many tasks.
RAW_WRITE_OPTIONS = WRITE_OPTIONS | {"parquet.block.row.count.limit": "20000"}


def enable_int64_timestamps(spark: SparkSession) -> None:
    """Configure a library-owned session to write timestamps as INT64.

    Spark's default, INT96, is slow to encode and decode, and has no statistics for predicate pushdown.
    """
    spark.conf.set(_TIMESTAMP_TYPE_SETTING, _MICROS)


def get_write_session(spark: SparkSession) -> SparkSession:
    """Return ``spark`` if it writes INT64 microsecond timestamps, or else a copy of the session that does.

    The encoding can only be set per session, and the caller's own writes must not be affected.
    """
    if spark.conf.get(_TIMESTAMP_TYPE_SETTING) == _MICROS:
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    enable_int64_timestamps(session)
    return session
