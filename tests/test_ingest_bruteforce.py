"""Decode, validation and response parsing against a strict pure-Python decoder on the sf0.01 tables.

The Python side re-states the rules independently with the json module: exact field names,
strict JSON types, RFC 3339 times, and decimal rounding from the shortest text of a number.
"""

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from cirrus.plans import ingest as jobs
from cirrus.sources.tables import read_table
from tests.conftest import data_dir

RFC = re.compile(r"^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$")
OBS = {"event_id": "s", "city": "s", "state": "s", "temperature_f": "f", "humidity": "i",
       "pressure_hpa": "f", "wind_speed_mph": "f", "precipitation_inch": "f", "weather_code": "i",
       "summary": "s", "recorded_at": "t"}
FC = {"event_id": "s", "city": "s", "state": "s", "current_time": "t", "current_weather_code": "i",
      "current_summary": "s", "forecast_hour": "t", "forecast_weather_code": "i",
      "forecast_summary": "s", "temperature_f": "f", "humidity": "i", "pressure_hpa": "f",
      "wind_speed_mph": "f", "precipitation_inch": "f", "message": "s", "recorded_at": "t"}
DEC = {"temperature_f": (5, 2), "pressure_hpa": (7, 2), "wind_speed_mph": (6, 2),
       "precipitation_inch": (6, 3)}


def _time(text):
    m = RFC.match(text)
    if not m:
        return None
    frac = (m.group(3) or "")[:7]
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}{frac}")
    except ValueError:
        return None


def decode(value, fields):
    """None when the value cannot be decoded, else the typed fields with zero defaults."""
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name, kind in fields.items():
        v = obj.get(name)
        if v is None:
            out[name] = {"s": "", "f": 0.0, "i": 0, "t": dt.datetime(1, 1, 1)}[kind]
        elif kind == "s":
            if not isinstance(v, str):
                return None
            out[name] = v
        elif kind == "f":
            if isinstance(v, bool) or not isinstance(v, (int, float)) or not math.isfinite(float(v)):
                return None
            out[name] = float(v)
        elif kind == "i":
            if isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31:
                return None
            out[name] = v
        else:
            if not isinstance(v, str) or _time(v) is None:
                return None
            out[name] = _time(v)
    return out


def rounded(x, precision, scale):
    try:
        d = Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** (precision - scale) else None


LIMITS = {"observation": {"event_id": 255, "city": 100, "state": 2, "summary": 100},
          "forecast": {"event_id": 255, "message": 255, "city": 100, "current_summary": 100,
                       "forecast_summary": 100, "state": 2}}


def validate(ev, kind):
    if not 0 <= ev["humidity"] <= 100:
        return "humidity", {}
    decs = {c: rounded(ev[c], p, s) for c, (p, s) in DEC.items()}
    if any(v is None for v in decs.values()):
        return "overflow", {}
    if any(len(ev[c]) > n for c, n in LIMITS[kind].items()):
        return "length", {}
    return None, decs


SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("kind,topic,fields", [("observation", "weather.current", OBS),
                                               ("forecast", "weather.forecast_comparison", FC)])
def test_decode_and_validate(spark, scale, kind, topic, fields):
    sf001 = data_dir(scale)
    messages = read_table(spark, sf001, "weather_messages").distinct().collect()
    expected = {(m.partition, m.offset): decode(m.value, fields)
                for m in messages if m.topic == topic}
    run = jobs.run_decode_observation_messages if kind == "observation" else jobs.run_decode_forecast_messages
    got = {(r.partition, r.offset): r for r in run(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, exp in expected.items():
        row = got[k]
        if exp is None:
            assert row.error == "decode", (k, row)
            continue
        assert row.error is None, (k, row)
        for name in fields:
            assert getattr(row, name) == exp[name], (k, name, getattr(row, name), exp[name])
    vrun = jobs.run_validate_observations if kind == "observation" else jobs.run_validate_forecasts
    vgot = {(r.partition, r.offset): r for r in vrun(spark, sf001).collect()}
    assert set(vgot) == {k for k, e in expected.items() if e is not None}
    for k, row in vgot.items():
        reason, decs = validate(expected[k], kind)
        assert row.reason == reason, (k, row, reason)
        assert row.accepted == (reason is None)
        for c in DEC:
            assert getattr(row, c) == decs.get(c), (k, c)


def _response_reason(status, body):
    if status != 200:
        return "status"
    try:
        obj = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "decode"
    if not isinstance(obj, dict):
        return "decode"
    def num(v):
        return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))

    def intish(v):
        return v is None or (isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31)

    cur = obj.get("current")
    if cur is not None:
        if not isinstance(cur, dict):
            return "decode"
        checks = {"time": lambda v: v is None or isinstance(v, str), "temperature_2m": num,
                  "relative_humidity_2m": intish, "surface_pressure": num,
                  "wind_speed_10m": num, "precipitation": num, "weather_code": intish}
        if not all(f(cur.get(k)) for k, f in checks.items()):
            return "decode"
    hourly = obj.get("hourly")
    if hourly is not None:
        if not isinstance(hourly, dict):
            return "decode"
        elems = {"time": lambda v: v is None or isinstance(v, str), "temperature_2m": num,
                 "relative_humidity_2m": intish, "surface_pressure": num,
                 "wind_speed_10m": num, "precipitation": num, "weather_code": intish}
        for k, f in elems.items():
            arr = hourly.get(k)
            if arr is None:
                continue
            if not isinstance(arr, list) or not all(f(v) for v in arr):
                return "decode"
    times = (hourly or {}).get("time")
    if not isinstance(times, list) or len(times) < 2:
        return "hourly"
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_parse_weather_responses(spark, scale):
    sf001 = data_dir(scale)
    rows = read_table(spark, sf001, "api_responses").distinct().collect()
    expected = {(r.poll_id, r.city, r.state, r.fetched_at): _response_reason(r.status, r.body)
                for r in rows}
    got = {(r.poll_id, r.city, r.state, r.fetched_at): r.reason
           for r in jobs.run_parse_weather_responses(spark, sf001).collect()}
    assert len(got) == len(rows)
    diffs = {k: (got[k], v) for k, v in expected.items() if got[k] != v}
    assert not diffs, list(diffs.items())[:5]


@pytest.mark.parametrize("scale", SCALES)
def test_upserts(spark, scale):
    folder = data_dir(scale)
    msgs = read_table(spark, folder, "weather_messages").distinct().collect()
    for kind, topic, fields, run in (
            ("observation", "weather.current", OBS, jobs.upsert_observations),
            ("forecast", "weather.forecast_comparison", FC, jobs.upsert_forecasts)):
        table = {}
        for m in sorted((m for m in msgs if m.topic == topic),
                        key=lambda m: (m.timestamp, m.partition, m.offset)):
            ev = decode(m.value, fields)
            if ev is None:
                continue
            reason, decs = validate(ev, kind)
            if reason:
                continue
            ev.update(decs)
            key = ev["event_id"] if kind == "observation" else (
                ev["city"], ev["state"], ev["current_time"], ev["forecast_hour"])
            first = ("city", "state") if kind == "observation" else ("event_id",)
            if key in table:
                keep = {c: table[key][c] for c in first}
                ev.update(keep)
            table[key] = ev
        got = run(spark, folder).collect()
        assert len(got) == len(table)
        for row in got:
            key = row.event_id if kind == "observation" else (
                row.city, row.state, row.current_time, row.forecast_hour)
            exp = table[key]
            for name in fields:
                assert getattr(row, name) == exp[name], (kind, key, name)


def _label(code):
    from cirrus.functions.dictionaries import CONDITION_LABELS

    return CONDITION_LABELS.get(code, "Unknown")


@pytest.mark.parametrize("scale", SCALES)
def test_derived_events(spark, scale):
    folder = data_dir(scale)
    rows = read_table(spark, folder, "api_responses").distinct().collect()
    minute = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$")

    def local(text):
        if not isinstance(text, str) or not minute.match(text):
            return None
        try:
            return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M")
        except ValueError:
            return None

    obs_exp, fc_exp = {}, {}
    for r in rows:
        if _response_reason(r.status, r.body) is not None:
            continue
        body = json.loads(r.body)
        cur = body.get("current") or {}
        micros = round((r.fetched_at.replace(tzinfo=dt.timezone.utc)
                        - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
        eid = f"evt-{micros * 1000}-{r.city}-{r.state}"
        code = cur.get("weather_code") or 0
        rec = local(cur.get("time")) or r.fetched_at
        obs_exp[eid] = (float(cur.get("temperature_2m") or 0), cur.get("relative_humidity_2m") or 0,
                        code, _label(code), rec)
        hourly = body.get("hourly") or {}
        times = hourly.get("time") or []
        arrays = [hourly.get(k) for k in ("temperature_2m", "relative_humidity_2m",
                                          "surface_pressure", "wind_speed_10m", "precipitation",
                                          "weather_code")]
        if (len(times) >= 2 and local(times[0]) and local(times[1])
                and all(isinstance(a, list) and len(a) >= 2 for a in arrays)):
            fcode = arrays[5][1] or 0
            msg = ("Expect conditions to continue" if fcode == code else
                   f"Expect weather to change - {_label(code)} to {_label(fcode)}")
            fc_exp[eid] = (rec, local(times[1]), fcode, float(arrays[0][1] or 0), msg)
    got_obs = {r.event_id: (r.temperature_f, r.humidity, r.weather_code, r.summary, r.recorded_at)
               for r in jobs.run_derive_observation_events(spark, folder).collect()}
    assert got_obs == obs_exp
    got_fc = {r.event_id: (r.current_time, r.forecast_hour, r.forecast_weather_code,
                           r.temperature_f, r.message)
              for r in jobs.run_derive_forecast_events(spark, folder).collect()}
    assert got_fc == fc_exp
