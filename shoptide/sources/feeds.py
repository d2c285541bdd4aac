"""The shop's typed event feeds and their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shoptide.sources.files import Location, join


@dataclass(frozen=True)
class Feed:
    """A Parquet table with a fixed schema. ``seq`` is a row's arrival position in its log."""

    name: str
    schema: str

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type."""
        return dict(column.split() for column in self.schema.split(","))

    def path(self, data_dir: str) -> str:
        """Return this feed's path under ``data_dir``."""
        return join(data_dir, f"{self.name}.parquet")

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this feed from ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return read_parquet(spark, self.schema, path)

    def stream(
        self, spark: SparkSession, path: str, max_files: int | None = None
    ) -> DataFrame:
        """Read existing and newly arriving files under ``path`` as a stream."""
        return stream_files(spark, path, "parquet", self.schema, max_files)


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string."""
    return StructType.fromDDL(schema).names


def read_parquet(
    spark: SparkSession, schema: str | StructType, *paths: str
) -> DataFrame:
    """Read exactly the ``schema`` columns from Parquet, or return an empty DataFrame if no paths are given."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not paths:
        columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in struct_type
        )
        return spark.range(1).select(*columns).filter(lit(False))
    return spark.read.schema(struct_type).parquet(*paths).select(*struct_type.names)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    max_files: int | None = None,
) -> DataFrame:
    """Read a directory (recursively) or a single file as a stream."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if Location(spark, path).is_file():
        # Spark only streams directories and globs, so use a glob that matches just this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.load(path)


USER_BEHAVIOR = Feed(
    "user_behavior",
    "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string,"
    " event_time timestamp",
)
ACCESS_LOG = Feed(
    "access_log",
    "seq bigint, ip string, user_id string, event_time timestamp, method string, url string",
)
AD_CLICKS = Feed(
    "ad_clicks",
    "seq bigint, user_id bigint, ad_id bigint, province string, city string, event_time timestamp",
)
MARKET_EVENTS = Feed(
    "market_events",
    "user_id string, behavior string, channel string, event_time timestamp",
)
ORDER_EVENTS = Feed(
    "order_events",
    "seq bigint, order_id bigint, event_type string, tx_id string, event_time timestamp",
)
RECEIPTS = Feed(
    "receipts", "seq bigint, tx_id string, pay_channel string, event_time timestamp"
)

FEEDS = (USER_BEHAVIOR, ACCESS_LOG, AD_CLICKS, MARKET_EVENTS, ORDER_EVENTS, RECEIPTS)
