import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashgrid.functions import (
    canonical_label,
    float_or_zero,
    int_or_zero,
    iso_timestamp_or_null,
    parse_us_timestamp,
    strict_int,
    street_key,
    us_timestamp_or_null,
    weekday_name,
    weekday_number,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_us_timestamp_twelve_hour_clock(spark):
    got = one_col(spark, ["01/02/2023 12:05:00 AM", "1/2/2023 1:05:00 pm", "01/02/2023 12:00:00 PM",
                          "02/30/2023 01:00:00 PM", "", None, "01/02/2023 13:05:00 PM"], us_timestamp_or_null)
    assert got == [dt.datetime(2023, 1, 2, 0, 5), dt.datetime(2023, 1, 2, 13, 5), dt.datetime(2023, 1, 2, 12, 0),
                   None, None, None, None]


def test_us_timestamp_cuts_no_text_into_pieces(spark):
    # Filters repeat an expression for each use, so it must stay cheap.
    plan = spark.range(1).select(us_timestamp_or_null(F.col("id").cast("string")))._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" not in plan


def test_us_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = one_col(spark, ["03/12/2023 02:30:00 AM"], us_timestamp_or_null)
        assert got == [dt.datetime(2023, 3, 12, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_iso_timestamp(spark):
    got = one_col(spark, ["2023-01-02T00:00:00", "2023-01-02T00:00:00.000", None], iso_timestamp_or_null)
    assert got == [dt.datetime(2023, 1, 2), None, None]


@pytest.mark.parametrize("bad", ["02/30/2023 01:00:00 PM", "", None])
def test_strict_timestamp_fails_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "v string")
    with pytest.raises(Exception):
        df.select(parse_us_timestamp(F.col("v"))).collect()


@pytest.mark.parametrize("bad", ["", "30.0", None, "3O"])
def test_strict_int_fails_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "v string")
    with pytest.raises(Exception):
        df.select(strict_int(F.col("v"))).collect()


def test_strict_int_reads_whole_numbers(spark):
    assert one_col(spark, ["30", "-5", "+7", "099"], strict_int) == [30, -5, 7, 99]


def test_int_or_zero(spark):
    got = one_col(spark, ["3.7", "-3.7", "1e2", "abc", "NaN", "1d", "", None, "inf", "1.0", " 2"], int_or_zero)
    assert got == [3, -3, 100, 0, 0, 0, 0, 0, 0, 1, 0]


def test_float_or_zero(spark):
    got = one_col(spark, ["41.5", "-87.25", ".5", "1e999", "0x1p3", "", None], float_or_zero)
    assert got == [41.5, -87.25, 0.5, 0.0, 0.0, 0.0, 0.0]


def test_weekdays(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 23, 59),), (dt.datetime(2023, 1, 2, 0, 0),)], "t timestamp_ntz")
    rows = df.select(weekday_name("t"), weekday_number("t"), weekday_name("t", padded=True)).collect()
    assert [tuple(r) for r in rows] == [("Sunday", 7, "Sunday   "), ("Monday", 1, "Monday   ")]


def test_labels_and_streets(spark):
    got = one_col(spark, ["  rain ", "RAIN", "rut,  holes", None, "", "\tSnow "], canonical_label)
    assert got == ["RAIN", "RAIN", "RUT, HOLES", "", "", "SNOW"]
    assert one_col(spark, [" kestrel ave ", "Élan st", None], street_key) == ["KESTREL AVE", "ÉLAN ST", ""]


def test_parsers_reject_a_trailing_line_break(spark):
    from crashgrid.functions import parsing as P

    text = {"us": "01/02/2023 01:05:00 PM", "iso": "2023-01-02T01:05:00", "n": "30"}
    df = spark.createDataFrame([tuple(v + "\n" for v in text.values())], list(text))
    row = df.select(P.us_timestamp_or_null("us"), P.iso_timestamp_or_null("iso"), P.int_or_null("n"), P.float_or_zero("n"), P.int_or_zero("n")).first()
    assert tuple(row) == (None, None, None, 0.0, 0)
    big = spark.createDataFrame([("9007199254740993",)], "n string").select(P.int_or_zero("n")).first()
    assert big[0] == 9007199254740993
