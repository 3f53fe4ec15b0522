import datetime as dt
import random

from pyspark.sql import functions as F

from scour.functions.dates import DATE_FORMATS, date_layout, parse_date


def strptime_first(text):
    """Brute force: the first layout Python's strptime reads (ASCII input)."""
    if text is None:
        return None, None
    for i, f in enumerate(DATE_FORMATS):
        try:
            return dt.datetime.strptime(text, f).date(), i + 1
        except ValueError:
            pass
    return None, 0


EXAMPLES = [
    "2023-01-30",
    "2023/01/30",
    "2023-01-30T10:00:00",
    "2023/01/30T10:00:00",
    "2023/01/30 10:00:00 PM",
    "01/30/2023",
    "01/30/23",
    "30/01/2023",
    "30/01/23",
    "30-01-2023",
    "30-01-23",
    "2023.01.30",
    "2023.01.30 10:00:00",
]


def _parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", parse_date("s").alias("d"), date_layout("s").alias("k")).collect()
    return {r["s"]: (r["d"], r["k"]) for r in rows}


def test_each_layout_reads_its_example(spark):
    got = _parse(spark, EXAMPLES)
    for i, v in enumerate(EXAMPLES):
        assert got[v] == (dt.date(2023, 1, 30), i + 1), v


def test_documented_cases(spark):
    cases = {
        "2023-1-5": dt.date(2023, 1, 5),
        "01/02/2023": dt.date(2023, 1, 2),
        "13/02/2023": dt.date(2023, 2, 13),
        "01-02-2023": dt.date(2023, 2, 1),
        "01/30/68": dt.date(2068, 1, 30),
        "01/30/69": dt.date(1969, 1, 30),
        "2023-02-29": None,
        "01-30-2023": None,
        "0000-01-01": None,
        "2023-01-30 10:00:00": None,
        "2023-01-30T10:00:00.000": None,
        " 2023-01-30": None,
        "invalid-date": None,
        "2023-13-45": None,
        "": None,
    }
    got = _parse(spark, list(cases))
    for v, want in cases.items():
        assert got[v][0] == want, v


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    r = df.select(parse_date("s").alias("d"), date_layout("s").alias("k")).collect()[0]
    assert r["d"] is None and r["k"] is None


def _random_text(rng):
    y4 = rng.choice(["2023", "1999", "0000", "2024", "0001", "99", "23", "202"])
    y2 = rng.choice(["23", "68", "69", "00", "5", "123"])
    m = rng.choice(["1", "01", "12", "13", "0", "00", "2", "02", " 2"])
    d = rng.choice(["1", "01", "29", "30", "31", "32", " 5", "0", "9"])
    hh = rng.choice(["0", "00", "12", "13", "23", "24", "7"])
    mm = rng.choice(["0", "00", "59", "60", "5"])
    ap = rng.choice(["AM", "pm", "Pm", "XM", ""])
    sep = rng.choice(["-", "/", ".", " "])
    sp = rng.choice([" ", "  ", "\t", ""])
    t = rng.choice(["T", "t", " "])
    shapes = [
        f"{y4}{sep}{m}{sep}{d}",
        f"{m}{sep}{d}{sep}{y4}",
        f"{d}{sep}{m}{sep}{y2}",
        f"{m}{sep}{d}{sep}{y2}",
        f"{y4}{sep}{m}{sep}{d}{t}{hh}:{mm}:{mm}",
        f"{y4}/{m}/{d}{sp}{hh}:{mm}:{mm}{sp}{ap}",
        f"{y4}.{m}.{d}{sp}{hh}:{mm}:{mm}",
        f"{rng.choice(['', ' '])}{y4}-{m}-{d}{rng.choice(['', ' ', 'Z'])}",
    ]
    return rng.choice(shapes)


def test_agrees_with_strptime_on_generated_texts(spark):
    rng = random.Random(20240101)
    values = sorted({_random_text(rng) for _ in range(6000)})
    got = _parse(spark, values)
    wrong = [(v, got[v], strptime_first(v)) for v in values if got[v] != strptime_first(v)]
    assert not wrong, wrong[:10]


def test_custom_layouts_fall_back_layout_by_layout(spark):
    df = spark.createDataFrame([("30.01.2023",), ("2023.01.30",)], "s string")
    out = df.select(parse_date(F.col("s"), ["%d.%m.%Y"]).alias("d")).collect()
    assert [r["d"] for r in out] == [dt.date(2023, 1, 30), None]


def test_many_columns_run_as_compiled_code(spark):
    columns = [f"c{i}" for i in range(12)]
    df = spark.createDataFrame([tuple(EXAMPLES[:12])], columns)
    spark.conf.set("spark.sql.codegen.fallback", "false")  # code too long to compile is now an error
    try:
        layouts = df.repartition(2).select(F.explode(F.array(*[date_layout(c) for c in columns])).alias("k"))
        assert {r["k"]: r["count"] for r in layouts.groupBy("k").count().collect()} == {i + 1: 1 for i in range(12)}
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
