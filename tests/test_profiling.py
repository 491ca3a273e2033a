import collections
import datetime as dt
import math
import statistics
from fractions import Fraction

import duckdb
import pytest

import claims_model as model
from ledgerlens.plans import application_jobs, profile_jobs

FOLDERS = ["sf0.01", "odd"]
EPOCH = dt.datetime(1970, 1, 1)


def raw_rows(d):
    return duckdb.sql(f"SELECT id, application_date, contracts FROM "
                      f"read_parquet('{d}/loan_applications.parquet')").fetchall()


def quantile(sorted_vals, p):
    pos = Fraction(p) * (len(sorted_vals) - 1)
    lo = math.floor(pos)
    hi = math.ceil(pos)
    frac = pos - lo
    return sorted_vals[lo] + (sorted_vals[hi] - sorted_vals[lo]) * frac


def micros(ts):
    return (ts - EPOCH) // dt.timedelta(microseconds=1)


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_profile(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    raws = raw_rows(d)
    dates = [model.parse_date_text(a) for _, a, _ in raws]
    typed = [model.typed_claims(c) for _, _, c in raws]
    want = {
        "id": (len(raws), len(raws), len({i for i, _, _ in raws})),
        "application_date": (len(raws), sum(x is not None for x in dates),
                             len({x for x in dates if x is not None})),
        "contracts": (len(raws), sum(x is not None for x in typed), None),
    }
    got = {r.column_name: (r.total_rows, r.non_null, r.distinct_values)
           for r in profile_jobs.column_profile(spark, d).collect()}
    assert got == want
    approx = {r.column_name: r for r in profile_jobs.column_profile_approx(spark, d).collect()}
    for name in ("id", "application_date"):
        assert abs(approx[name].distinct_values - want[name][2]) <= 0.05 * want[name][2]
    assert approx["contracts"].distinct_values is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_describe_application_date(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    vals = sorted(micros(x) for x in (model.parse_date_text(a) for _, a, _ in raw_rows(d)) if x)
    r = profile_jobs.describe_application_date(spark, d).collect()[0]
    assert r["count"] == len(vals)
    assert micros(r["mean"]) == sum(vals) // len(vals)
    assert micros(r["min"]) == vals[0] and micros(r["max"]) == vals[-1]
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        assert micros(r[name]) == math.floor(quantile(vals, p))
    a = profile_jobs.describe_application_date_approx(spark, d).collect()[0]
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        m = micros(a[name])
        assert m in vals
        ranks = [i for i, v in enumerate(vals) if v == m]
        target = p * (len(vals) - 1)
        assert min(abs(i - target) for i in ranks) <= 0.01 * len(vals)


def _check_describe(row, vals, with_std=True):
    vals = sorted(vals)
    assert row["count"] == len(vals)
    assert close(row["mean"], statistics.fmean(vals))
    if with_std:
        assert close(row["std"], statistics.stdev(vals) if len(vals) > 1 else None, rel=1e-7)
    else:
        assert row["std"] is None
    assert close(row["min"], vals[0]) and close(row["max"], vals[-1])
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        assert close(row[name], float(quantile([Fraction(v) for v in vals], p)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_describe_contract_counts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    counts = [len(c) for c in (model.typed_claims(c) for _, _, c in raw_rows(d)) if c]
    _check_describe(profile_jobs.describe_contract_counts(spark, d).collect()[0], counts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_describe_claims(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    claims = [c for cl in (model.typed_claims(c) for _, _, c in raw_rows(d)) if cl for c in cl]
    rows = {r.column_name: r for r in profile_jobs.describe_claims(spark, d).collect()}
    cols = {"summa": [c[4] for c in claims if c[4] is not None],
            "loan_summa": [c[5] for c in claims if c[5] is not None],
            "claim_date": [(c[1] - dt.date(1970, 1, 1)).days for c in claims if c[1]],
            "contract_date": [(c[2] - dt.date(1970, 1, 1)).days for c in claims if c[2]]}
    for name, vals in cols.items():
        assert rows[name]["total_claims"] == len(claims)
        _check_describe(rows[name], vals, with_std=name in ("summa", "loan_summa"))


def _hist(vals, n):
    lo, hi = min(vals), max(vals)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / n
    counts = collections.Counter(min(n, math.floor((v - lo) / w) + 1) for v in vals)
    return {b: (lo + (b - 1) * w, lo + b * w, counts.get(b, 0)) for b in range(1, n + 1)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_histograms(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    raws = raw_rows(d)
    dates = [x for x in (model.parse_date_text(a) for _, a, _ in raws) if x]
    typed = [model.typed_claims(c) for _, _, c in raws]
    claims = [c for cl in typed if cl for c in cl]
    want = {
        "date": _hist([float((x.date() - dt.date(1970, 1, 1)).days) for x in dates], 5),
        "hour": _hist([float(x.hour) for x in dates], 24),
        "minute": _hist([float(x.minute) for x in dates], 60),
        "second": _hist([float(x.second) for x in dates], 60),
        "number_of_contracts": _hist([float(len(c)) for c in typed if c], 378),
        "summa": _hist([c[4] for c in claims if c[4] is not None], 100),
        "loan_summa": _hist([c[5] for c in claims if c[5] is not None], 100),
        "contract_year": _hist([float(c[2].year) for c in claims if c[2]], 100),
        "claim_year": _hist([float(c[1].year) for c in claims if c[1]], 100),
    }
    got = collections.defaultdict(dict)
    for job in (profile_jobs.hist_application_time, profile_jobs.hist_contract_counts,
                profile_jobs.hist_claim_amounts, profile_jobs.hist_claim_years):
        for r in job(spark, d).collect():
            got[r.column_name][r.bin] = (r.bin_lo, r.bin_hi, r["count"])
    assert set(got) == set(want)
    for name, bins in want.items():
        assert set(got[name]) == set(bins), name
        for b, (lo, hi, c) in bins.items():
            glo, ghi, gc = got[name][b]
            assert gc == c, (name, b)
            assert close(glo, lo) and close(ghi, hi)


def _census(text):
    objs = model.load_claim_objects(text)
    out = set()
    for o in objs:
        for k, v in o.items():
            if v is None or (isinstance(v, str) and not isinstance(v, model._Num) and v.strip() == ""):
                t = "null"
            elif isinstance(v, bool):
                t = "boolean"
            elif isinstance(v, model._Num):
                t = "float" if any(ch in v for ch in ".eE") else "integer"
            elif isinstance(v, str):
                t = "date" if model.DMY.fullmatch(v) else "string"
            elif isinstance(v, list):
                t = "array"
            else:
                t = "object"
            out.add((k, t))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_census(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = set()
    for _, _, c in raw_rows(d):
        if model.typed_claims(c) is not None:
            want |= _census(c)
    got = {tuple(r) for r in profile_jobs.json_key_types(spark, d).collect()}
    assert got == want
    assert {r.value_type for r in profile_jobs.json_value_types(spark, d).collect()} == {t for _, t in want}


def test_claim_tables(spark, sf_dir):
    raws = raw_rows(sf_dir)
    flat = [(i, pos, *c) for i, _, cl in raws for pos, c in enumerate(model.typed_claims(cl) or [])]
    got = collections.Counter(tuple(r) for r in application_jobs.flatten_claims(spark, sf_dir).collect())
    assert got == collections.Counter(flat)
    head = [tuple(r) for r in application_jobs.claims_head(spark, sf_dir).collect()]
    assert [h[:2] for h in head] == sorted((f[0], f[1]) for f in flat)[:10]
    nulls = {r.column_name: (r.total_claims, r.null_count)
             for r in application_jobs.claim_null_counts(spark, sf_dir).collect()}
    for k, name in enumerate(model.FIELDS):
        assert nulls[name] == (len(flat), sum(f[2 + k] is None for f in flat))
    latest = application_jobs.latest_claim_date(spark, sf_dir).collect()[0][0]
    assert latest == max(f[3] for f in flat if f[3])
    banks = {r.bank: r for r in application_jobs.claim_bank_summary(spark, sf_dir).collect()}
    by_bank = collections.defaultdict(list)
    for f in flat:
        by_bank[f[5]].append(f)
    assert set(banks) == set(by_bank)
    for b, fs in by_bank.items():
        r = banks[b]
        assert (r.claims, r.applications, r.disbursed) == (
            len(fs), len({f[0] for f in fs}), sum(f[4] is not None for f in fs))
        s = [f[6] for f in fs if f[6] is not None]
        assert close(r.total_summa, sum(s) if s else None)


def test_parse_reports(spark, sf_dir):
    raws = raw_rows(sf_dir)

    def status(text, parsed):
        if text is None or text.strip() == "":
            return "blank"
        return "invalid" if parsed is None else "ok"
    want = collections.Counter()
    bad = collections.Counter()
    for i, a, c in raws:
        ds = status(a, model.parse_date_text(a))
        cs = status(c, model.typed_claims(c))
        want[("application_date", ds)] += 1
        want[("contracts", cs)] += 1
        if "invalid" in (ds, cs):
            reason = "both" if ds == cs else ("application_date" if ds == "invalid" else "contracts")
            bad[(i, a, c, reason)] += 1
    got = {(r.column_name, r.status): r.row_count
           for r in application_jobs.parse_error_report(spark, sf_dir).collect()}
    assert len(got) == 6
    assert got == {k: want.get(k, 0) for k in got}
    q = collections.Counter(tuple(r) for r in application_jobs.quarantine_bad_applications(spark, sf_dir).collect())
    assert q == bad


def test_feature_summaries(spark, sf_dir):
    scored = [tuple(r) for r in application_jobs.scored_applications(spark, sf_dir).collect()]
    distinct = {(r.feature, r.value) for r in application_jobs.feature_distinct_values(spark, sf_dir).collect()}
    names = ("tot_claim_cnt_l180", "disb_bank_loan_wo_tbc", "day_sinlastloan")
    want = {(n, None if s[2 + k] is None else float(s[2 + k])) for s in scored for k, n in enumerate(names)}
    assert distinct == want
    summary = {(r.feature, r.bucket): r.row_count
               for r in application_jobs.feature_sentinel_summary(spark, sf_dir).collect()}
    assert len(summary) == 12
    for k, n in enumerate(names):
        vals = [s[2 + k] for s in scored]
        assert summary[(n, "-3")] == sum(v == -3 for v in vals if v is not None)
        assert summary[(n, "null")] == sum(v is None for v in vals)
        assert sum(summary[(n, b)] for b in ("-3", "-1", "other", "null")) == len(vals)
    tail = [tuple(r) for r in application_jobs.features_tail(spark, sf_dir).collect()]
    assert [t[0] for t in tail] == sorted(s[0] for s in scored)[-10:]
    dup = {r.id: (r.row_count, r.distinct_rows)
           for r in application_jobs.application_id_duplicates(spark, sf_dir).collect()}
    groups = collections.defaultdict(list)
    for i, a, c in raw_rows(sf_dir):
        groups[i].append((a, c))
    assert dup == {i: (len(v), len(set(v))) for i, v in groups.items() if len(v) > 1}


def test_census_number_literals(spark):
    # Made-up claim cells covering each value type, including fraction-written whole numbers.
    from ledgerlens.operators import profiling
    from ledgerlens.schemas import LOAN_APPLICATIONS_RAW
    text = ('[{"a": 15.0, "b": 15, "c": 12345678901234567890123, "d": 1e3, "e": "01.02.2020",'
            ' "f": " ", "g": null, "h": [1], "i": {"x": 1}, "j": true, "k": "txt", "l": -0.50}]')
    raw = spark.createDataFrame([(1, None, text), (2, None, '[{"z": "31.02.2020", "y": 1.5}]')],
                                LOAN_APPLICATIONS_RAW)
    got = {tuple(r) for r in profiling.json_key_types(raw).collect()}
    assert got == {("a", "float"), ("b", "integer"), ("c", "integer"), ("d", "float"),
                   ("e", "date"), ("f", "null"), ("g", "null"), ("h", "array"), ("i", "object"),
                   ("j", "boolean"), ("k", "string"), ("l", "float")}
