"""Column functions against plain-Python versions on generated text."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from rechargeflow.functions import columns as C

FEE = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def python_fee(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not FEE.fullmatch(t):
        return None
    value = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return value if abs(value) < decimal.Decimal(10) ** 16 else None


def python_time(text):
    if text is None or not re.fullmatch(r"[0-9]{17}", text):
        return None
    try:
        return dt.datetime.strptime(text[:14], "%Y%m%d%H%M%S").replace(microsecond=int(text[14:]) * 1000)
    except ValueError:
        return None


fee_text = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{1,6}(\.[0-9]{0,4})? ?\Z"),
    st.sampled_from(["", "abc", "--", "NaN", "1,000", " 20", "-30", "20.009", "12.345", "1e3", ".5", "5.", "+7"]),
    st.text(alphabet="0123456789.,+- aN", max_size=8),
)

time_text = st.one_of(
    st.none(),
    st.builds(
        lambda y, mo, d, h, mi, s, ms: f"{y:04d}{mo:02d}{d:02d}{h:02d}{mi:02d}{s:02d}{ms:03d}",
        st.integers(1990, 2040), st.integers(0, 14), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61), st.integers(0, 999),
    ),
    st.text(alphabet="0123456789-: ", min_size=0, max_size=20),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(fee_text, min_size=1, max_size=30))
def test_fee_value_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.fee_value("t")).collect()]
    assert got == [python_fee(t) for t in texts]
    valid = [r[0] for r in df.select(C.fee_is_valid("t")).collect()]
    assert valid == [t is not None and bool(FEE.fullmatch(t.strip(" "))) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(time_text, min_size=1, max_size=30))
def test_strict_timestamp_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.strict_timestamp("t")).collect()]
    assert got == [python_time(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-10**9, 10**9)), min_size=1, max_size=30))
def test_duration_ticks_truncate_toward_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    got = [r[0] for r in df.select(C.duration_ticks("ms")).collect()]
    assert got == [None if v is None else int(v / 3600) for v in values]


FIELDS = ("serviceName", "requestId", "receiveNotifyTime", "chargefee", "bussinessRst", "provinceCode")

number_text = st.from_regex(r"\A-?(0|[1-9][0-9]{0,8})(\.[0-9]{1,4})?([eE][+-]?[0-9]{1,2})?\Z")
json_scalar = st.one_of(
    st.none(),
    st.booleans(),
    number_text.map(lambda t: ("num", t)),
    st.text(alphabet="abc 0123_-.青", max_size=6),
)


def _render(value) -> str:
    import json

    if isinstance(value, tuple):
        return value[1]
    return json.dumps(value, ensure_ascii=False)


@st.composite
def message_value(draw):
    kind = draw(st.sampled_from(["object", "object", "object", "array", "string", "cut", "null"]))
    if kind == "null":
        return None
    if kind == "array":
        return "[1, 2]"
    if kind == "string":
        return '"just text"'
    keys = draw(st.lists(st.sampled_from(FIELDS + ("ServiceName", "other", "retMsg")), unique=True, max_size=7))
    body = ", ".join(f'"{k}": {_render(draw(json_scalar))}' for k in keys)
    text = "{" + body + ', "ext": {"chargefee": 1}}' if draw(st.booleans()) else "{" + body + "}"
    return text[: max(1, len(text) // 2)] if kind == "cut" else text


def python_decode(value):
    import json

    try:
        obj = json.loads(value, parse_int=lambda t: ("num", t), parse_float=lambda t: ("num", t))
    except (TypeError, ValueError):
        return (False,) + (None,) * len(FIELDS)
    if not isinstance(obj, dict):
        return (False,) + (None,) * len(FIELDS)
    out = []
    for name in FIELDS:
        v = obj.get(name)
        if isinstance(v, tuple):
            out.append(v[1])
        elif isinstance(v, bool):
            out.append("true" if v else "false")
        else:
            out.append(v)
    return (True, *out)


@settings(max_examples=40, deadline=None)
@given(st.lists(message_value(), min_size=1, max_size=25))
def test_decode_matches_python_json(spark, values):
    import datetime as dt

    from rechargeflow.operators.decode import decode_messages
    from rechargeflow.schema import MESSAGE_SCHEMA

    rows = [(i, "t", 0, i, dt.datetime(2026, 6, 1), None, v) for i, v in enumerate(values)]
    got = decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("msg_id").collect()
    assert [tuple(r[c] for c in ("is_json",) + FIELDS) for r in got] == [python_decode(v) for v in values]
