"""Read input tables with explicit schemas. Each is a ``{name}.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from votegaps.election import ROUNDS
from votegaps.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``INPUT_SCHEMAS`` from ``data_dir``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 16 * 2**30
) -> DataFrame:
    """Stream a table defined in ``INPUT_SCHEMAS``, about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark ignores files more than a week older than the newest one seen.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_state_codes(spark: SparkSession, data_dir: str) -> list[str]:
    """Collect the valid state codes. There are only a few dozen, regardless of log volume."""
    return sorted(
        row.uf for row in read_input(spark, data_dir, "states").select("uf").collect()
    )


def read_state_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of valid state (``uf``) and election round (``turno``)."""
    round_col = explode(lit(list(ROUNDS))).alias("turno")
    return read_input(spark, data_dir, "states").select("uf", round_col)
