"""Property checks: decoders against plain Python on generated text, rollup invariants."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationflow.functions.calendar import season_of
from stationflow.functions.measures import decimal_value, is_present, malformed_packed, packed_tenths
from stationflow.plans import rollups
from stationflow.schemas import OBSERVATION_SCHEMA
from tests import brute_force as bf

_DECIMAL = re.compile(r"^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$")

packed_text = st.one_of(
    st.none(),
    st.from_regex(r"[ +\-]{0,2}[0-9]{1,5}(,[0-9A-Z]{0,2})?(,x)?", fullmatch=True),
    st.text(alphabet=" +-0123456789.,abcNE9", max_size=9),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(packed_text, min_size=1, max_size=40))
def test_packed_decoding_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "TMP string")
    got = df.select(packed_tenths("TMP").alias("t"), is_present("TMP").alias("p"),
                    malformed_packed("TMP").alias("m")).collect()
    for v, r in zip(values, got):
        want = bf.tenths(v)
        assert r.t == want, v
        present = v is not None and "+9999" not in v
        assert r.p == present and r.m == (present and want is None), v


elevation_text = st.one_of(st.none(), st.sampled_from(["+9999", "-999.9", " 12.0", "12,5", "N/A", "1e3", "", "7.", ".5"]),
                           st.from_regex(r"[ +\-]?[0-9]{1,4}(\.[0-9]{1,2})?([eE][+-]?[0-9])?", fullmatch=True))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(elevation_text, min_size=1, max_size=30))
def test_elevation_decoding_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ELEVATION string")
    got = [r.e for r in df.select(decimal_value("ELEVATION").alias("e")).collect()]
    for v, e in zip(values, got):
        if v is None or "+9999" in v or not _DECIMAL.match(v):
            assert e is None, v
        else:
            assert float(e) == float(_DECIMAL.match(v).group(1)), v


def test_seasons_are_calendar_quarters(spark):
    months = spark.createDataFrame([(m,) for m in list(range(1, 13)) + [None]], "m int")
    got = [r.s for r in months.select(season_of(F.col("m")).alias("s")).collect()]
    assert got == ["Winter"] * 3 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Spring"]


reading = st.tuples(
    st.sampled_from(["S1", "S2", "S3"]),
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2020, 12, 30), max_value=dt.datetime(2021, 1, 2))),
    st.one_of(st.none(), st.integers(-400, 400).map(lambda t: f"{'-' if t < 0 else '+'}{abs(t):04d},1"),
              st.just("+9999,9"), st.just("bad,1")),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(reading, min_size=1, max_size=60), parts=st.integers(1, 5))
def test_rollups_are_exact_and_ordered(spark, rows, parts):
    full = [tuple({"STATION": s, "DATE": d, "TMP": t}.get(f.name) for f in OBSERVATION_SCHEMA.fields)
            for s, d, t in rows]
    obs = spark.createDataFrame(full, OBSERVATION_SCHEMA).repartition(parts)
    got = {r.date: (r.min_tmp, r.max_tmp) for r in rollups.min_max_tmp_by_day(obs).collect()}
    means = {r.date: r.mean_tmp for r in rollups.mean_tmp_by_day(obs).collect()}
    groups: dict = {}
    for s, d, t in rows:
        tenths = bf.tenths(t)
        if tenths is not None:
            groups.setdefault(d.date() if d else None, []).append(tenths)
    assert set(got) == set(groups) == set(means)
    for k, vals in groups.items():
        assert got[k] == (min(vals) / 10, max(vals) / 10)
        assert means[k] == sum(vals) / (len(vals) * 10)
        assert got[k][0] <= means[k] <= got[k][1]
