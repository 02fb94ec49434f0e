from datetime import date, timedelta

from pyspark.sql.functions import col, lit

from debutcast.functions import calendar
from debutcast.plans.launches import launch_sequence_check
from tests.helpers import write_input_tables, launch, sorted_tuples


def test_week_to_month_uses_week_start_date(spark):
    weeks_df = spark.createDataFrame(
        [(week,) for week in (1, 5, 9, 21, 41, 45, 52, 54)], "week int"
    )
    months_df = weeks_df.select("week", calendar.week_to_month(col("week")))
    assert [month for _, month in sorted_tuples(months_df)] == [
        1,
        1,
        2,
        5,
        10,
        11,
        12,
        1,
    ]


def test_week_to_month_depends_on_base_year(spark):
    months_df = spark.range(1).select(
        *(calendar.week_to_month(lit(40), year) for year in (2024, 2025))
    )
    assert months_df.first() == (9, 10)


def test_month_offset_wraps_only_below_minus_six(spark):
    cases = [
        (5, 5, 0),
        (10, 5, 5),
        (1, 11, 2),
        (5, 6, -1),
        (1, 7, -6),
        (1, 8, 5),
        (12, 1, 11),
    ]
    df = spark.createDataFrame(cases, "month int, launch int, expected int")
    assert df.filter(
        calendar.wrapped_month_offset(col("month"), col("launch")) != col("expected")
    ).isEmpty()


def test_fiscal_periods_follow_4_4_5_calendar_before_and_after_anchor(spark):
    expected, day = [], calendar.FISCAL_ANCHOR - timedelta(2 * 364)
    for period, weeks in enumerate([4, 4, 5] * 16):
        expected += [
            (day + timedelta(offset), period % 12 + 1, day, weeks)
            for offset in range(7 * weeks)
        ]
        day += timedelta(weeks=weeks)

    index = calendar.period_index("day")
    periods_df = spark.createDataFrame(
        [row[:1] for row in expected], "day date"
    ).select(
        "day",
        calendar.period_number(index),
        calendar.period_start_date(index),
        calendar.weeks_in_period(index),
    )
    assert sorted_tuples(periods_df) == expected
    assert (date(2025, 6, 30), 6, date(2025, 6, 30), 5) in expected


def test_only_date_based_alignment_is_sequential_for_all_launches(spark, tmp_path):
    units = [1] * 6
    data_dir = write_input_tables(
        tmp_path,
        monthly_actuals=launch("may", 2025, 5, units)
        + launch("oct", 2025, 10, units)
        + launch("dec", 2024, 12, units),
        scale_features=[
            {"item_id": item, "launch_abs_week": week}
            for item, week in {"may": 21, "oct": 41, "dec": 1}.items()
        ],
    )
    result_df = launch_sequence_check(spark, data_dir)
    assert result_df.count() == 9
    assert sorted_tuples(
        result_df.filter("NOT is_sequential"), "item_id", "alignment", "offsets"
    ) == [
        ("dec", "calendar_minimum", [0, 1, 2, 3, 4, 11]),
        ("dec", "launch_week", [0, 1, 2, 3, 4, 11]),
        ("oct", "calendar_minimum", [0, 1, 2, 9, 10, 11]),
    ]
