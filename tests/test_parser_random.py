"""The station and yield parsers agree with a plain Python reading of the same rules on random lines."""

from __future__ import annotations

import datetime as dt
import random
import re

from agroclimate import schemas as S
from agroclimate.sources import landing

T0 = dt.datetime(2024, 1, 1)
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def _fields(line):
    if line.endswith("\r"):
        line = line[:-1]
    return [p.strip(" ") for p in line.split("\t")]


def _date(text):
    if not re.fullmatch(r"[0-9]{8}", text or ""):
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def station_reason(station, line):
    f = _fields(line)
    if not station or len(station) > 30:
        return "bad_station"
    if len(f) != 4:
        return "field_count"
    if _date(f[0]) is None:
        return "bad_date"
    if not all(NUMBER.fullmatch(x) for x in f[1:]):
        return "bad_number"
    return None


def yield_reason(line):
    f = _fields(line)
    if len(f) != 2:
        return "field_count"
    if not re.fullmatch(r"[0-9]+", f[0]) or int(f[0]) > 32767:
        return "bad_year"
    if not NUMBER.fullmatch(f[1]):
        return "bad_number"
    return None


def random_line(rnd, kind):
    """A made-up landing line, often valid, otherwise damaged in one of many ways."""
    pieces = {"station": [f"{rnd.randint(1950, 2030)}{rnd.randint(0, 13):02d}{rnd.randint(0, 32):02d}"]
              + [rnd.choice(["12", "-9999", "3.5", "+7", "-0.25", "NaN", "", "NA", "T", "1.", ".5", "1e3",
                             "  42 ", "0", "99999999999"]) for _ in range(3)],
              "yield": [rnd.choice(["1990", "0199", "40000", "19x9", "-5", " 2001 ", ""]),
                        rnd.choice(["118.5", "7", "abc", "", "-3.25", "1,5"])]}[kind]
    roll = rnd.random()
    if roll < 0.1:
        pieces = pieces[:-1]
    elif roll < 0.2:
        pieces = pieces + ["extra"]
    sep = "\t" if rnd.random() > 0.05 else " "
    line = sep.join(pieces)
    ending = rnd.choice(["", "", "", "\r", "\r\r", " "])
    return line + ending


def test_random_lines_match_python(spark):
    rnd = random.Random(11)
    names = ["USC1", "a.b", "", "X" * 31, "Estación", "S 2"]
    rows, expect_station, expect_yield = [], {}, {}
    for i in range(1500):
        if i % 3:
            name = rnd.choice(names)
            line = random_line(rnd, "station")
            fid = names.index(name)
            rows.append((fid, f"wx_data/{name}.txt", T0, i, line))
            expect_station[(fid, i)] = station_reason(name, line)
        else:
            line = random_line(rnd, "yield")
            rows.append((99, "yld_data/y.txt", T0, i, line))
            expect_yield[i] = yield_reason(line)
    lines = spark.createDataFrame(rows, S.BUCKET_LINES)
    got_station = {(r.file_id, r.line_no): r.reject_reason for r in landing.scan_station_files(lines).collect()}
    assert got_station == expect_station
    got_yield = {r.line_no: r.reject_reason for r in landing.scan_yield_files(lines).collect()}
    assert got_yield == expect_yield
    fast = {(r.file_id, r.line_no) for r in landing.accepted_station_lines(lines).collect()}
    assert fast == {k for k, v in expect_station.items() if v is None}
