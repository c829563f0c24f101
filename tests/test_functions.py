"""Column functions on small hand-made rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from turnstile.functions import (
    coerce_date,
    coerce_double,
    coerce_long,
    date_key,
    iso_weekday,
    month_name,
    normalize_text,
    round_half_away,
    season_label,
    strict_date,
    trim_blanks,
    utc_date,
    weekday_name,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_month_day_year_dates(spark):
    values = ["1/4/2025", "01/04/2025", "2/30/2025", "4/31/2025", "1/4/25", "2025-01-04",
              " 1/4/2025", "13/1/2025", None, "2/29/2024", "12/31/2024"]
    got = [r[0] for r in one_col(spark, values).select(coerce_date("v")).collect()]
    assert got == [dt.date(2025, 1, 4), dt.date(2025, 1, 4), None, None, None, None, None,
                   None, None, dt.date(2024, 2, 29), dt.date(2024, 12, 31)]


def test_integers(spark):
    values = ["2.0", "1e2", " 3 ", "2.5", "12F", "many", "N/A", None, "-4", " 7\t",
              "99999999999999999999", "+5", "5."]
    got = [r[0] for r in one_col(spark, values).select(coerce_long("v")).collect()]
    assert got == [2, 100, 3, None, None, None, None, None, -4, 7, None, 5, 5]


def test_doubles(spark):
    values = ["NaN", "inf", "12F", "$5", "$54.00", "54.25", " .5 ", "-1e-2", None, "N/A"]
    got = [r[0] for r in one_col(spark, values).select(coerce_double("v")).collect()]
    assert got == [None, None, None, None, None, 54.25, 0.5, -0.01, None, None]


def test_text_trims_unicode_blanks_and_keeps_inner_spacing(spark):
    # Made-up section names padded with tabs, no-break and ideographic spaces.
    values = ["\tLower  Bowl ", "　CLUB ", None, "   ", "Suite"]
    df = one_col(spark, values)
    lowered = [r[0] for r in df.select(normalize_text("v")).collect()]
    assert lowered == ["lower  bowl", "club", "nan", "", "suite"]
    kept_case = [r[0] for r in df.select(normalize_text("v", lower=False)).collect()]
    assert kept_case == ["Lower  Bowl", "CLUB", "nan", "", "Suite"]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2025, 1, 4),)], "d date")
    rows = df.select(
        date_key("d"), iso_weekday("d"), F.weekofyear("d"), F.year("d"), month_name("d"),
        weekday_name("d"), season_label("d"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (20241230, 1, 1, 2024, "december", "monday", "2024-25"),
        (20250104, 6, 1, 2025, "january", "saturday", "2024-25"),
    ]


def test_season_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 6, 30),), (dt.date(2024, 7, 1),), (dt.date(1999, 12, 1),)], "d date"
    )
    assert [r[0] for r in df.select(season_label("d")).collect()] == ["2023-24", "2024-25", "1999-00"]


def test_strict_date_raises_on_malformed_text(spark):
    import pytest

    assert one_col(spark, ["2024-01-05", None]).select(strict_date("v")).collect() == [(dt.date(2024, 1, 5),), (None,)]
    for text in ("2024-1x-05", "2024-05", "2024", ""):
        with pytest.raises(Exception, match="yyyy-MM-dd"):
            one_col(spark, [text]).select(strict_date("v")).collect()


def test_numbers_beyond_a_double_are_not_rounded_into_range(spark):
    texts = ["1e400", "-1e400", "9007199254740993.5", "9007199254740993.0", "1.00000000000001", "2e3"]
    df = one_col(spark, texts)
    assert [r[0] for r in df.select(coerce_double("v")).collect()][:2] == [None, None]
    assert [r[0] for r in df.select(coerce_long("v")).collect()] == [None, None, None, 9007199254740993, None, 2000]


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp"
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rounding_halves_away_from_zero(spark):
    values = [1.005, 2.675, 0.285, -1.005, 10.125, 105088.03499999999, 1.004, None]
    got = [r[0] for r in one_col(spark, values, "double").select(round_half_away("v")).collect()]
    assert got == [1.01, 2.68, 0.29, -1.01, 10.13, 105088.04, 1.0, None]


def test_padded_and_plain_text_give_the_same_values(spark):
    plain = ["12", "007", "12.50", "-3", "1e2", "abc", "12F", "0x1p3", "9223372036854775808", "1/2/2024"]
    blanks = ["", " ", "\t", "\u00a0", "\u2028"]
    padded = spark.createDataFrame([(b + v + e, v) for v in plain for b in blanks for e in blanks], "padded string, v string")
    for read in (trim_blanks, coerce_long, coerce_double):
        assert padded.where(~read("padded").eqNullSafe(read("v"))).count() == 0


def test_a_date_of_the_right_shape_only(spark):
    values = ["1/2/2024", "1/2/2024\n", "2024-01-02", "2024", "--", "", "1/2/2024\n3", None]
    got = [r[0] for r in one_col(spark, values).select(coerce_date("v")).collect()]
    assert got == [dt.date(2024, 1, 2)] + [None] * 7
