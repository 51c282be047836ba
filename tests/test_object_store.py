import pytest

from sensorkit.sources.object_store import ObjectStoreSettings, read_battery_from_store
from tests import golden
from tests.tables import write_battery


def test_settings_hold_for_one_read_only(spark):
    """The keys are made up; the read fails, as no such store can be reached."""
    settings = ObjectStoreSettings("readings", "2024", region="nowhere-1", access_key="made-up", secret_key="made-up")
    assert settings.hadoop_options()["fs.s3a.bucket.readings.secret.key"] == "made-up"
    for fmt in ("parquet", "csv"):
        with pytest.raises(Exception):
            read_battery_from_store(spark, settings, fmt)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert not [e for e in conf.iterator() if "bucket.readings" in e.getKey()]
    assert "made-up" not in str(spark.conf.getAll)


def test_all_files_under_the_prefix_are_read(spark, workdir):
    write_battery(f"{workdir}/b.parquet", golden.BATTERY)
    settings = ObjectStoreSettings(workdir, "", scheme="file")
    assert read_battery_from_store(spark, settings).count() == len(golden.BATTERY)
