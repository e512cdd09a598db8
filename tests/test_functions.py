import datetime as dt
import math

from pyspark.sql import functions as F

from candlewick.functions import event_time, fixed_text, half_even, iso_text, shortest_text
from candlewick.functions import jsonread as J

UTC = dt.timezone.utc


def _one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_event_time_truncates_and_ignores_zone(spark):
    cases = {
        "2024-03-01T10:00:09.999999+00:00": dt.datetime(2024, 3, 1, 10, 0, 9, 999000, UTC),
        "2024-03-01T10:00:05+00:00": dt.datetime(2024, 3, 1, 10, 0, 5, tzinfo=UTC),
        "2024-03-01T10:00:05Z": dt.datetime(2024, 3, 1, 10, 0, 5, tzinfo=UTC),
        "2024-03-01T10:00:05.123456-05:00": dt.datetime(2024, 3, 1, 10, 0, 5, 123000, UTC),
        "2024-03-01 10:00:05.1": dt.datetime(2024, 3, 1, 10, 0, 5, 100000, UTC),
        "2024-03-01T10:00:05.123456789+00:00": dt.datetime(2024, 3, 1, 10, 0, 5, 123000, UTC),
        "junk": None, "n/a": None, "0": None, "": None, "None": None,
        "2024-13-01T10:00:00+00:00": None, "2024-02-30T10:00:00+00:00": None,
        "1709287205000": None, None: None,
    }
    df = _one_col(spark, list(cases), "string").select("x", event_time("x").alias("t"))
    got = {r.x: r.t for r in df.collect()}
    for text, want in cases.items():
        have = got[text]
        if want is None:
            assert have is None, text
        else:
            assert have.replace(tzinfo=UTC) == want, text


def test_fixed_decimals_round_exact_binary_half_even(spark):
    cases = [(2.675, 2, "2.67"), (0.125, 2, "0.12"), (1.005, 2, "1.00"), (56.25, 1, "56.2"),
             (1234567.125, 2, "1234567.12"), (-8.2649, 2, "-8.26"), (0.5, 0, "0")]
    rows = spark.createDataFrame(cases, "x double, p int, want string").collect()
    for r in rows:
        got = spark.range(1).select(fixed_text(F.lit(r.x), r.p).alias("t")).first().t
        assert got == r.want == f"{r.x:.{r.p}f}"
    # Rounded doubles equal Python's round() on a tie-heavy sample.
    values = [i / 1000 + 0.0005 for i in range(0, 3000, 7)]
    df = _one_col(spark, values, "double").select("x", half_even(F.col("x"), 2).alias("r"))
    for r in df.collect():
        assert r.r == round(r.x, 2)


def test_shortest_text_of_rounded_values(spark):
    df = _one_col(spark, [56.5, 0.0, -8.26, 100.0, 0.03, 7.3], "double")
    got = [r.t for r in df.select(shortest_text(F.col("x"), 2).alias("t")).collect()]
    assert got == ["56.5", "0.0", "-8.26", "100.0", "0.03", "7.3"]


def test_iso_text_adds_fraction_only_when_present(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 10, 0, 10, tzinfo=UTC),),
                                (dt.datetime(2024, 3, 1, 10, 0, 10, 250000, tzinfo=UTC),)], "t timestamp")
    assert [r.s for r in df.select(iso_text("t").alias("s")).collect()] == [
        "2024-03-01T10:00:10", "2024-03-01T10:00:10.25"]


def test_json_object_accepts_only_one_object(spark):
    # Made-up messages covering each way a value can fail to be one object.
    cases = {
        '{"a": 1}': True, ' \t{"a": 1}\n': True, '{"a": NaN}': True, '{"a": [NaN, 1]}': True,
        '{"a": 1}\x00\x00junk': False, '{"a": 1} x': False, '{"a":1}{"b":2}': False,
        '{"a":1} ] x': False, '{"a":1}, {"b":2}': False, '{oops': False, '': False,
        'null': False, '[]': False, '[{"a": 1}]': False, "{'a': 1}": False, '{"a": 1,}': False,
        '{"a": Infinity}': False, None: False,
    }
    df = _one_col(spark, list(cases), "string").select("x", J.json_object("x").isNotNull().alias("ok"))
    for r in df.collect():
        assert r.ok == cases[r.x], repr(r.x)


def test_json_field_kinds(spark):
    df = _one_col(spark, ['{"p": 1.5, "q": "2.5", "r": " 3 ", "s": "x", "n": null, "i": 4, "f": 4.0,'
                          ' "b": true, "z": NaN, "P": 9}'], "string")
    names = ["p", "q", "r", "s", "n", "i", "f", "b", "z", "missing"]
    prepared = J.with_json_fields(df, "x", names)
    row = prepared.select(
        *[J.json_number(n).alias(f"num_{n}") for n in names],
        *[J.quoted_number(n).alias(f"q_{n}") for n in names],
        *[J.json_string(n).alias(f"s_{n}") for n in names],
        *[J.json_integer(n).alias(f"i_{n}") for n in names],
    ).first().asDict()
    assert row["num_p"] == 1.5 and row["num_q"] is None and row["num_i"] == 4.0
    assert math.isnan(row["num_z"])
    assert row["q_q"] == 2.5 and row["q_r"] == 3.0 and row["q_s"] is None and row["q_p"] is None
    assert row["s_s"] == "x" and row["s_q"] == "2.5" and row["s_p"] is None and row["s_z"] is None
    assert row["i_i"] == 4 and row["i_f"] is None and row["i_p"] is None
    assert row["num_missing"] is None and row["num_n"] is None and row["num_b"] is None


def test_rounding_gives_the_double_of_the_written_decimal(spark):
    """Near ties, far from them, and for values that are no usual numbers."""
    near = [k / 1000 + d for k in range(-3000, 3000, 5) for d in (0.0, 1e-12, -1e-12, 3e-4)]
    values = [*near, -0.0, -0.001, 1e7 + 0.125, 123456789.125, 4e15, 1e300, math.nan, math.inf, -math.inf, None]
    df = _one_col(spark, values, "double")
    for places in (1, 2, 4):
        rows = df.select(half_even(F.col("x"), places).alias("a"), fixed_text(F.col("x"), places).try_cast("double").alias("b")).collect()
        assert [repr(r.a) for r in rows] == [repr(r.b) for r in rows]
