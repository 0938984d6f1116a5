"""Logs and tables on disk: CSV exchange, day tables, keyed merges, capture resume."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of
from trafficlens.plans.capture import capture_and_detect
from trafficlens.session import list_files, read_text, write_once
from trafficlens.sources import id_cuts
from trafficlens.sources.keyed import VersionedTable, merge_by_key, read_keyed
from trafficlens.sources.models import NoModelError
from trafficlens.sources.packets import (
    LIVE_CAPTURE,
    NO_DATA,
    SAMPLE_DATA,
    append_packet_csv,
    load_packet_source,
    parse_packet_log,
    read_packet_csv,
)

RAW = "packet_id long, sensor string, timestamp string, src_ip string, dst_ip string, protocol string, src_port string, dst_port string, packet_size string, flags string"

# Made-up log lines with awkward text.
ODD_TEXT = [
    (1, "s-1", "2026-06-01 00:00:01", "10.0.0.1", "10.0.0.2", "TCP", "1", "2", "60", "PA"),
    (2, "s-1", "2026-06-01 00:00:02", "a,b", 'say "hi"', "tab\there", " 3 ", "4", "5", " S "),
    (3, "s-2", "", "", None, "line\nbreak", "n/a", "", None, ""),
    (4, "s-2", "2026-06-01T00:00:04Z", "x" * 2000, "10.0.0.9", "udp", "4444.0", "-1", "1e3", None),
    (4, "s-2", "2026-06-01T00:00:04Z", "x" * 2000, "10.0.0.9", "udp", "4444.0", "-1", "1e3", None),
]


def test_csv_log_round_trip_keeps_text(spark):
    raw = spark.createDataFrame(ODD_TEXT, RAW)
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "log")
    append_packet_csv(raw.filter("packet_id < 3"), folder)
    append_packet_csv(raw.filter("packet_id >= 3"), folder)
    back = parse_packet_log(read_packet_csv(spark, folder))
    expected = parse_packet_log(raw).select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in parse_packet_log(raw).dtypes]
    )
    assert rows_of([tuple(r) for r in back.collect()]) == rows_of([tuple(r) for r in expected.collect()])
    with pytest.raises(ValueError):
        append_packet_csv(raw.select("sensor", "packet_id"), folder)


def test_csv_records_are_numbered_by_file_and_row_without_a_sort(spark, tmp_path, capsys):
    # Made-up records; the later files are larger, so tasks take them first.
    for name, count in (("a", 1), ("b", 0), ("c", 40), ("d", 900)):
        lines = [f'"{name}\n{row}",x' for row in range(count)]
        (tmp_path / f"{name}.csv").write_text("\n".join(["flags,my label", *lines, ""]))
    numbered = read_packet_csv(spark, str(tmp_path))
    numbered.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
    got = [r.flags for r in sorted(numbered.collect(), key=lambda r: r.packet_id)]
    assert got == ["a\n0", *(f"c\n{i}" for i in range(40)), *(f"d\n{i}" for i in range(900))]
    assert sorted(r.packet_id for r in numbered.collect()) == list(range(941))


def test_keyed_merge_replaces_inserts_and_keeps(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "v")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    merge_by_key(first, table, ["k"])
    merge_by_key(spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string"), table, ["k"])
    merge_by_key(spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string"), table, ["k"])
    assert sorted(tuple(r) for r in read_keyed(spark, table).collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_id_cuts_are_exact_for_large_ids(spark):
    base = 1 << 62
    df = spark.createDataFrame([(base + i,) for i in range(1, 101)], "packet_id long")
    (cut,) = id_cuts(df, "packet_id", [0.5])
    assert base + 45 <= cut <= base + 55


def test_capture_detect_refuses_without_a_model(spark):
    frames = spark.read.parquet(f"{data_dir('sf0.001')}/frames.parquet")
    empty_store = tempfile.mkdtemp(prefix="store-")
    with pytest.raises(NoModelError):
        capture_and_detect(spark, frames, empty_store, os.path.join(empty_store, "log"))
    assert not os.path.exists(os.path.join(empty_store, "log"))


def test_source_fallback(spark):
    root = tempfile.mkdtemp(prefix="src-")
    live, sample = os.path.join(root, "live"), os.path.join(root, "sample")
    _, tag = load_packet_source(spark, live, sample)
    assert tag == NO_DATA
    spark.createDataFrame(ODD_TEXT, RAW).write.parquet(sample)
    df, tag = load_packet_source(spark, live, sample)
    assert tag == SAMPLE_DATA and df.count() == 5
    spark.createDataFrame([], RAW).write.parquet(live)
    df, tag = load_packet_source(spark, live, sample)
    assert tag == LIVE_CAPTURE and df.count() == 0


def test_an_unfinished_merge_is_ignored(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "v")
    merge_by_key(spark.createDataFrame([(1, "a")], "k long, v string"), table, ["k"])
    # A later version whose job died before committing: data files, no _SUCCESS marker.
    broken = os.path.join(table, "v=00000099-deadbeef")
    spark.createDataFrame([(1, "zzz")], "k long, v string").write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert [tuple(r) for r in read_keyed(spark, table).collect()] == [(1, "a")]
    merge_by_key(spark.createDataFrame([(2, "b")], "k long, v string"), table, ["k"])
    assert sorted(tuple(r) for r in read_keyed(spark, table).collect()) == [(1, "a"), (2, "b")]


def _files(table):
    found = []
    for folder, _, names in os.walk(table):
        found += [os.path.join(folder, name) for name in names if name.endswith(".parquet")]
    return set(found)


def test_a_merge_leaves_the_files_of_other_days(spark):
    schema, path = "minute timestamp, status string, packets long", os.path.join(tempfile.mkdtemp(prefix="days-"), "t")
    first, second = dt.datetime(2026, 6, 1, 23, 59), dt.datetime(2026, 6, 2)
    table = VersionedTable(spark, path, part=F.to_date("minute"))
    table.merge(spark.createDataFrame([(first, "Normal", 1), (second, "Normal", 2)], schema), ["minute", "status"])
    of_first = {f for f in _files(path) if "2026-06-01" in f}
    table.merge(spark.createDataFrame([(second, "Normal", 3), (second, "ANOMALY", 1)], schema), ["minute", "status"])
    assert of_first and of_first == {f for f in _files(path) if "2026-06-01" in f}
    rows = sorted(tuple(r) for r in read_keyed(spark, path).collect())
    assert rows == [(first, "Normal", 1), (second, "ANOMALY", 1), (second, "Normal", 3)]
    table.merge(spark.createDataFrame([], schema), ["minute", "status"])
    assert read_keyed(spark, path).count() == 3


def test_old_versions_expire(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    table = VersionedTable(spark, path, keep=3)
    for i in range(12):
        table.replace(spark.createDataFrame([(i,)], "n long").coalesce(1))
    assert read_keyed(spark, path).first().n == 11
    assert len(os.listdir(f"{path}/rows")) == 3
    assert len([name for name in os.listdir(f"{path}/versions") if name.endswith(".json") and not name.startswith(".")]) == 3


def test_merges_at_once_lose_no_row(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: merge_by_key(spark.createDataFrame([(i, "x")], "k long, v string"), path, ["k"]), range(8)))
    assert sorted(r.k for r in read_keyed(spark, path).collect()) == list(range(8))


def test_a_file_is_written_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="once-"), "a.json")
    assert write_once(spark, path, "first é") and not write_once(spark, path, "second")
    assert read_text(spark, path) == "first é" and list_files(spark, os.path.dirname(path)) == ["a.json"]
