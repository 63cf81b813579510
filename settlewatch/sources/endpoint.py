"""A Spark data source or sink, defined by format and options so that jobs can take it as a parameter."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default a file stream ignores files over a week older than the latest one, which could skip restored files.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}

# Estimated message size, needed because the Kafka source limits batches only by message count.
_MESSAGE_BYTES = 500
_BATCH_LIMIT_OPTIONS = {
    "maxbytespertrigger",
    "maxfilespertrigger",
    "maxoffsetspertrigger",
}


@dataclass(frozen=True)
class Endpoint:
    """A format and its options. The options may contain credentials, so they are excluded from ``repr``."""

    format: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def parquet(cls, path: str, **options: str) -> Self:
        """Create an endpoint for the Parquet files at a path or glob."""
        return cls("parquet", {"path": path, **options})

    def with_defaults(self, **options: str) -> Self:
        """Return a copy with ``options`` as defaults. Existing options take precedence."""
        return replace(self, options={**options, **self.options})

    def in_batches(self, batch_bytes: int | None) -> Self:
        """Return the endpoint with micro-batches limited to about ``batch_bytes``, unless it already has a limit."""
        if batch_bytes is None or _BATCH_LIMIT_OPTIONS & {
            name.lower() for name in self.options
        }:
            return self
        if self.format == "kafka":
            return self.with_defaults(
                maxOffsetsPerTrigger=str(max(batch_bytes // _MESSAGE_BYTES, 1))
            )
        return self.with_defaults(maxBytesPerTrigger=str(batch_bytes))

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the endpoint's current contents as a batch DataFrame."""
        return spark.read.load(format=self.format, schema=schema, **self.options)

    def read_stream(
        self, spark: SparkSession, schema: StructType | None = None
    ) -> DataFrame:
        """Read the endpoint as a stream. Omit ``schema`` for formats that define their own."""
        return spark.readStream.load(
            format=self.format,
            schema=schema,
            **self.with_defaults(**_UNLIMITED_FILE_AGE_OPTIONS).options
        )

    def append(self, df: DataFrame) -> None:
        """Append the rows of ``df`` to the endpoint."""
        df.write.save(format=self.format, mode="append", **self.options)
