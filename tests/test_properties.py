"""Generated inputs checked against plain-Python statements of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwright.functions.symbols import clean_symbol, is_well_formed, reject_reason

SPACES = " \t\n  　\x1c"
ALPHABET = "aAbBzZ09.-^:@ " + SPACES
PIECES = st.lists(st.one_of(st.sampled_from(["ticker:", "SYMBOL:", "Ticker: ", "symbol:symbol:"]),
                            st.text(alphabet=ALPHABET, max_size=6)), max_size=4).map("".join)
SHAPES = [r"[A-Z]{1,5}", r"[A-Z]{1,4}\.[A-Z]{1,2}", r"[A-Z]{1,5}-[A-Z]", r"[A-Z]{1,5}\^[A-Z]"]


def python_clean(s):
    s = s.strip().upper()
    for label in ("TICKER:", "SYMBOL:"):
        if s.startswith(label):
            s = s[len(label):]
            break
    return "".join(ch for ch in s if not ch.isspace())


def python_reason(s):
    if any(re.fullmatch(p, s) for p in SHAPES):
        return None
    if s == "":
        return "empty"
    if s.isdigit() and s.isascii():
        return "all_digits"
    if not re.match("[A-Z]", s):
        return "bad_first_char"
    if re.search(r"[^A-Z0-9.\-^]", s):
        return "bad_char"
    return "bad_shape"


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(PIECES, min_size=300, max_size=300))
def test_cleaning_and_validation_match_the_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw string")
    got = df.select("i", "raw", clean_symbol(F.col("raw")).alias("s")).select(
        "i", "raw", "s", is_well_formed(F.col("s")).alias("ok"), reject_reason(F.col("s")).alias("why")).collect()
    for r in got:
        want = python_clean(r.raw)
        assert r.s == want, (r.raw, r.s, want)
        assert r.why == python_reason(want), (want, r.why)
        assert r.ok == (r.why is None)


def python_fill(values_newest_first, limit=3):
    out, last, run = [], None, 0
    for v in values_newest_first:
        if v is None:
            run += 1
            out.append(last if last is not None and run <= limit else None)
        else:
            last, run = v, 0
            out.append(v)
    return out


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.one_of(st.none(), st.floats(1, 100, allow_nan=False)), min_size=1, max_size=40),
                min_size=30, max_size=30))
def test_gap_filling_matches_the_rule(spark, series):
    import datetime as dt
    from barwright.operators import bars
    rows = [(f"S{k}", dt.date(2024, 1, 1) + dt.timedelta(days=i), v, v, v, v, v, None if v is None else 1)
            for k, vals in enumerate(series) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, "
                                     "adj_close double, volume bigint")
    got = {}
    for r in bars.fill_gaps(df).collect():
        got[(r.symbol, r.date)] = r.close
    for k, vals in enumerate(series):
        newest_first = list(reversed(vals))
        want = list(reversed(python_fill(newest_first)))
        have = [got[(f"S{k}", dt.date(2024, 1, 1) + dt.timedelta(days=i))] for i in range(len(vals))]
        assert have == want, (vals, have, want)
