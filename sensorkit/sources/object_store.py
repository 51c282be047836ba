"""Reading exports from an object-store bucket and prefix.

Bucket, prefix, region, endpoint and credentials are settings handed in by
the caller (for instance from the deployment's configuration), never
written in code.  They are passed to Hadoop's S3A connector as per-bucket
options of this read only: nothing stays in the session, and other buckets keep
their own settings.  The connector jar must be on the cluster's classpath.  Only objects under the
prefix are listed and read, in key order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sensorkit.sources.csv_exports import read_battery_csv
from sensorkit.sources.tables import read_battery_table


@dataclass(frozen=True)
class ObjectStoreSettings:
    bucket: str
    prefix: str
    region: str | None = None
    endpoint: str | None = None
    access_key: str | None = None
    secret_key: str | None = None
    scheme: str = "s3a"

    @property
    def uri(self) -> str:
        prefix = self.prefix.strip("/")
        root = f"{self.scheme}://{self.bucket.rstrip('/')}"
        return f"{root}/{prefix}/" if prefix else f"{root}/"

    def hadoop_options(self) -> dict[str, str]:
        """Per-bucket S3A settings for this bucket only."""
        if self.scheme not in ("s3a", "s3"):
            return {}
        base = f"fs.s3a.bucket.{self.bucket}"
        opts = {
            "endpoint": self.endpoint,
            "endpoint.region": self.region,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
        }
        return {f"{base}.{k}": v for k, v in opts.items() if v}


def read_battery_from_store(spark: SparkSession, settings: ObjectStoreSettings, fmt: str = "parquet") -> DataFrame:
    """Typed battery readings (plus ``ts_us``) from every export object under the prefix.

    ``fmt`` is ``parquet`` for Parquet exports or ``csv`` for gzip CSV exports.
    """
    options = settings.hadoop_options()
    if fmt == "parquet":
        return read_battery_table(spark, settings.uri, recursive=True, options=options)
    if fmt == "csv":
        return read_battery_csv(spark, settings.uri, options)
    raise ValueError(f"unknown export format {fmt!r}")
