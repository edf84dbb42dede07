"""Stream the event topic from Kafka or from an archive, using the `schemas.MESSAGES` schema."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cartwake.schemas import MESSAGES

_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}
_ARCHIVE_BYTES_PER_CORE = 128 * 2**20


def _quote_jaas_value(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic and its connection settings. Reading requires the `spark-sql-kafka-0-10` package."""

    bootstrap_servers: str
    topic: str
    starting_offsets: str = "latest"
    security_protocol: str = "PLAINTEXT"
    sasl_mechanism: str = "PLAIN"
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    max_offsets_per_batch: int | None = None

    def options(self) -> dict[str, str]:
        """Return options for Spark's Kafka source. Offsets that expired unread are skipped without failing."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.security.protocol": self.security_protocol,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
        }
        if self.max_offsets_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_batch)
        return (
            options | self._login()
            if self.security_protocol.startswith("SASL")
            else options
        )

    def _login(self) -> dict[str, str]:
        if self.username is None or self.password is None:
            raise ValueError(
                f"{self.security_protocol} needs a user name and a password"
            )
        if self.sasl_mechanism not in _LOGIN_MODULES:
            raise ValueError(
                f"the SASL mechanism must be one of {', '.join(_LOGIN_MODULES)}"
            )
        credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
        return {
            "kafka.sasl.mechanism": self.sasl_mechanism,
            "kafka.sasl.jaas.config": f"{_LOGIN_MODULES[self.sasl_mechanism]} required {credentials};",
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe to the topic. High-volume partitions are split across several tasks."""
        parallelism = spark.sparkContext.defaultParallelism
        return to_messages(
            spark.readStream.format("kafka")
            .options(minPartitions=parallelism, **self.options())
            .load()
        )


def to_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to the library's message schema."""
    return records.selectExpr(
        "bigint(partition) AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS msg_time",
        "value AS payload",
    )


def stream_archive(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream archived messages from a Parquet file, or from a folder to which files are added.

    Each batch is capped at `files_per_batch` files or, by default, at enough bytes for one task per core.
    """
    if files_per_batch is None:
        rate_limit = {
            "maxBytesPerTrigger": _ARCHIVE_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism
        }
    else:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    # The file source accepts a single file only through a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(MESSAGES)
        .options(**rate_limit)
        .parquet(f"{parent}{slash}{{{name}}}")
    )
