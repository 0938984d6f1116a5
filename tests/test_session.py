"""Session settings and shared folders."""

from __future__ import annotations

from trafficlens.session import content_signature, path_exists, prepare, run_dir, shared_dir


def test_shared_folder_follows_the_session(spark):
    base = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured is not None and base.rstrip("/").split("/")[-1] in configured
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(base) and not path_exists(spark, first)


def test_prepare_pins_utc(spark):
    prepare(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_signature_changes_when_a_table_grows(spark, tmp_path):
    path = str(tmp_path / "t")
    assert content_signature(spark, path) == ("missing",)
    spark.range(3).write.parquet(path)
    before = content_signature(spark, path)
    spark.range(3).write.mode("append").parquet(path)
    assert content_signature(spark, path) != before


def test_generated_methods_stay_compilable(spark):
    prepare(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
