"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from trafficlens.operators import reports
from trafficlens.operators.detection import score_packets
from trafficlens.plans.common import current_model, parsed_log
from trafficlens.plans.dashboard import classified_table
from trafficlens.sources import read_table
from trafficlens.sources.packets import parse_packet_log


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_a_wide_input_adds_no_shuffle(spark):
    folder = data_dir("sf0.001")
    cores = spark.sparkContext.defaultParallelism
    wide = parse_packet_log(read_table(spark, folder, "packet_log").repartition(cores))
    text = plan(score_packets(wide, current_model(spark, folder)))
    assert text.count("Exchange") == 1
    assert "ArrowEvalPython" in text


def test_a_narrow_scan_is_spread_once(spark):
    folder = data_dir("sf0.001")
    text = plan(score_packets(parsed_log(spark, folder), current_model(spark, folder)))
    assert text.count("Exchange hashpartitioning(packet_id") == 1


def test_first_ports_are_limited_before_the_shuffle(spark):
    text = plan(reports.target_ports(classified_table(spark, data_dir("sf0.001"))))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("name", ["attack_distribution", "protocol_distribution", "source_attack_types"])
def test_reports_aggregate_before_shuffling(spark, name):
    text = plan(getattr(reports, name)(classified_table(spark, data_dir("sf0.001"))))
    assert "partial_count" in text


def test_report_filters_reach_the_scan(spark):
    text = plan(reports.attack_timeline(classified_table(spark, data_dir("sf0.001"))))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,ANOMALY)" in text
