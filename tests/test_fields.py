"""Column functions of the export CSV dialect, on hand-written edge cases."""

import pytest
from pyspark.sql import functions as F

from trendrank.functions import fields as FF
from trendrank.operators.normalize import normalize_value

SPLIT_RAW = [
    ("", [""]),
    ("a,,", ["a", "", ""]),
    ('a,"b,c",d', ["a", '"b,c"', "d"]),
    ('a,b"c,d"e,f', ["a", 'b"c,d"e', "f"]),
    ('a,"b,c', ["a", '"b,c']),
    ('a\\"b,c', ['a\\"b,c']),
]

SPLIT_CLEAN = [
    ('"a ""x"" b",c', ["a x b", "c"]),
    ('"",a', ["", "a"]),
    ('a,"b,c', ["a", "b,c"]),
]

TRIM = [(" a b ", "a b"), ("\ta\t", "a"), ("\u0001a\u001f", "a"), ("\u00a0a", "\u00a0a")]

PARSE_LONG = [
    ("+12", 12), ("-12", -12), ("007", 7), ("", 0), ("12.5", 0), ("1e3", 0),
    ("1,000", 0), ("0x10", 0), ("12\u007f", 0), ("٣", 0),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", 0),
    ("-9223372036854775808", -9223372036854775808),
]

DATE_SHAPE = [
    ("2017-11-13", True), ("2017-13-45", True), ("2017-1-3", False),
    ("2017-11-13T17:13:01.000Z", False), ("2017-11-13 ", False), ("2017-11-13\n", False),
]


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_fields_raw(spark):
    got = _one(spark, [i for i, _ in SPLIT_RAW], FF.split_fields_raw)
    assert got == [o for _, o in SPLIT_RAW]


def test_split_fields_deletes_quotes(spark):
    got = _one(spark, [i for i, _ in SPLIT_CLEAN], FF.split_fields)
    assert got == [o for _, o in SPLIT_CLEAN]


def test_join_inverts_split(spark):
    texts = [i for i, _ in SPLIT_RAW] + ['"unclosed, a, b', ',,,', '"a"b"c",d', 'x,"y""z",\r']
    got = _one(spark, texts, lambda c: FF.join_fields(FF.split_fields_raw(c)))
    assert got == texts


def test_leading_fields_match_full_split(spark):
    texts = ['a,"b,c",d,e,f', "a", 'a,b,"c', ",,,,,,,,,", 'x,"y,z",1,2,3,4,5,6,7,8,9']
    for n in (1, 3, 8):
        got = _one(spark, texts, lambda c: FF.leading_fields_raw(c, n))
        full = _one(spark, texts, FF.split_fields_raw)
        assert got == [f[:n] for f in full]


def test_pick_field_defaults_on_short_rows(spark):
    df = spark.createDataFrame([("a,b,c,d",), ("a,b",)], "v string")
    got = [r[0] for r in df.select(FF.pick_field(FF.split_fields_raw("v"), 3, "UNKNOWN")).collect()]
    assert got == ["d", "UNKNOWN"]
    assert [r[0] for r in df.select(FF.pick_field(FF.split_fields_raw("v"), 3)).collect()] == ["d", None]


def test_trim_field(spark):
    assert _one(spark, [i for i, _ in TRIM], FF.trim_field) == [o for _, o in TRIM]


def test_parse_long(spark):
    assert _one(spark, [i for i, _ in PARSE_LONG], FF.parse_long) == [o for _, o in PARSE_LONG]


def test_date_shape(spark):
    assert _one(spark, [i for i, _ in DATE_SHAPE], FF.is_date_shaped) == [o for _, o in DATE_SHAPE]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("a,b,c,d,e,2017-11-13T17:13:01.000Z,g", "a,b,c,d,e,2017-11-13,g"),
        ('a,b,c,d,e,"2017-11-13T10:00:00.000Z",g', 'a,b,c,d,e,"2017-11-1,g'),
        ("a,b,c,d,e, 2017-11-13T10:00:00.000Z,g", "a,b,c,d,e, 2017-11-1,g"),
        ("a,b,c,d,e,short,g", "a,b,c,d,e,short,g"),
        ("a,b,c,d,e", "a,b,c,d,e"),
        ('a,"b,c",c,d,e,2017-11-13T00:00:00Z', 'a,"b,c",c,d,e,2017-11-13'),
        ("a,b,c,d,e,2017-11-13T00:00:00Z\r", "a,b,c,d,e,2017-11-13"),
        ("a,b,c,d,e,😀😀😀😀😀😀😀😀😀😀😀,g", "a,b,c,d,e,😀😀😀😀😀😀😀😀😀😀,g"),
        ("video_id,a,b,c,d,publish_time,x", "video_id,a,b,c,d,publish_time,x"),
        ("\ufeffvideo_id,a,b,c,d,publish_time,x", "\ufeffvideo_id,a,b,c,d,publish_ti,x"),
        ("", ""),
    ],
)
def test_normalize_line(spark, line, expected):
    assert _one(spark, [line], FF.normalize_line) == [expected]


def test_long_quoted_field_does_not_overflow(spark):
    big = "a," + '"xy"z' * 40000 + ",c"
    assert _one(spark, [big], lambda c: F.size(FF.split_fields_raw(c))) == [3]
    assert _one(spark, [big], FF.normalize_line) == [big]


def test_normalize_matches_python_model(spark):
    """Against a direct model of the rule over many generated lines."""
    import random

    rng = random.Random(7)
    alphabet = ['a', 'b', ',', '"', ' ', '1', '-', 'T', '\t']

    def split(line):
        fields, cur, quoted = [], [], False
        for ch in line:
            if ch == '"':
                quoted = not quoted
                cur.append(ch)
            elif ch == ',' and not quoted:
                fields.append("".join(cur))
                cur = []
            else:
                cur.append(ch)
        fields.append("".join(cur))
        return fields

    def model(line):
        if line.startswith("video_id,"):
            return line
        f = split(line)
        if len(f) > 5 and len(f[5]) >= 10:
            f[5] = f[5][:10]
        return ",".join(f)

    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    assert _one(spark, lines, FF.normalize_line) == [model(x) for x in lines]
    assert _one(spark, lines, FF.split_fields_raw) == [split(x) for x in lines]
    assert _one(spark, lines, FF.split_fields) == [[f.replace('"', "") for f in split(x)] for x in lines]
    staged = normalize_value(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert [r.value for r in staged.collect()] == [model(x) for x in lines]


def test_parse_long_matches_python_model(spark):
    import random
    import re

    rng = random.Random(5)
    pieces = ["0", "1", "9", "+", "-", " ", "\t", ".", ",", "e", "٣", "\x7f", "9223372036854775807", "9223372036854775808"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) for _ in range(500)]

    def model(text):
        s = text.strip("".join(chr(c) for c in range(0x21)))
        if not re.fullmatch(r"[+-]?[0-9]+", s, flags=re.ASCII):
            return 0
        value = int(s)
        return value if -(2**63) <= value < 2**63 else 0

    got = _one(spark, texts, lambda c: FF.parse_long(FF.trim_field(c)))
    assert got == [model(t) for t in texts]
