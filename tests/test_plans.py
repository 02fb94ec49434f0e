"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest

from debutcast.jobs import JOBS


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job):
        JOBS[job](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def operators_above_scan(plan, column):
    """Return the ancestors of the file scan that reads `column`, ordered from the scan to the root."""
    lines = [
        (len(match[1]), match[2])
        for match in re.finditer(r"(?m)^([ :+-]*)(\w.*)", plan)
    ]
    (scan_index,) = (
        i
        for i, (_, text) in enumerate(lines)
        if text.startswith("FileScan") and column in text
    )
    depth, operators = lines[scan_index][0], []
    for indent, text in reversed(lines[:scan_index]):
        if indent < depth:
            depth = indent
            operators.append(text)
    return operators


@pytest.mark.parametrize(
    "job, column",
    [
        ("date_aligned_signatures", "loaded_at"),
        ("stockout_free_signatures", "loaded_at"),
        ("analog_shape_rows", "loaded_at"),
        ("weekly_shape_signatures", "report_id"),
    ],
)
def test_sales_are_semi_joined_to_small_match_list_before_shuffle(plan_of, job, column):
    operators = [
        op
        for op in operators_above_scan(plan_of(job), column)
        if "Exchange" in op or "LeftSemi" in op
    ]
    assert "LeftSemi" in operators[0]


@pytest.mark.parametrize(
    "job", ["promo_lift", "stockout_lost_units", "weekly_shape_signatures"]
)
def test_door_reports_are_aggregated_by_item_within_one_shuffle(
    plan_of, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    _, second_exchange, *_ = (
        op
        for op in operators_above_scan(plan_of(job), "report_id")
        if op.startswith("Exchange")
    )
    assert set(re.findall(r"(?:_lookup_)?(\w+)#", second_exchange)) == {"item_id"}


def test_accuracy_job_prunes_text_columns_and_pushes_down_filter(plan_of):
    plan = plan_of("monthly_forecast_accuracy")
    assert "EqualTo(item_type,HIST)" in plan
    assert "title" not in plan and "description" not in plan
