import collections
import datetime as dt

import duckdb
import pytest

import claims_model as model
from ledgerlens.plans import application_jobs as jobs

FOLDERS = ["sf0.01", "odd"]


def raw_rows(data_dir):
    return duckdb.sql(f"SELECT id, application_date, contracts FROM "
                      f"read_parquet('{data_dir}/loan_applications.parquet')").fetchall()


def multiset(rows):
    return collections.Counter(rows)


def _claims_tuple(claims):
    if claims is None:
        return None
    return tuple(tuple(c) for c in claims)


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_application_date(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = multiset(tuple(r) for r in jobs.parse_application_date(spark, d).collect())
    want = multiset((i, a, model.parse_date_text(a)) for i, a, _ in raw_rows(d))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_contracts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = multiset((r.id, _claims_tuple(r.claims)) for r in jobs.parse_contracts(spark, d).collect())
    want = multiset((i, _claims_tuple(model.raw_claims(c))) for i, _, c in raw_rows(d))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_claims(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = multiset((r.id, _claims_tuple(r.claims)) for r in jobs.normalize_claims(spark, d).collect())
    want = multiset((i, _claims_tuple(model.typed_claims(c))) for i, _, c in raw_rows(d))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_features_match_model(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    raws = raw_rows(d)
    as_of = dt.date(2024, 2, 14)
    dated = [(i, model.parse_date_text(a)) for i, a, _ in raws if model.parse_date_text(a)]
    first = min(dated)[1] if dated else None
    want = multiset(
        (i, model.parse_date_text(a), model.tot_claim_cnt(model.typed_claims(c), as_of),
         model.disb_exposure(model.typed_claims(c)),
         model.days_since(model.typed_claims(c), first)) for i, a, c in raws)
    got = multiset(tuple(r) for r in jobs.scored_applications(spark, d).collect())
    assert got == want
    per_row = multiset(tuple(r) for r in jobs.day_sinlastloan_per_row(spark, d).collect())
    assert per_row == multiset(
        (i, model.days_since(model.typed_claims(c), model.parse_date_text(a))) for i, a, c in raws)
    by_contract = multiset(tuple(r) for r in jobs.day_sinlastloan_by_contract_date(spark, d).collect())
    assert by_contract == multiset(
        (i, model.days_since(model.typed_claims(c), model.parse_date_text(a), field=2))
        for i, a, c in raws)


def test_udf_and_expression_features_agree(spark, sf_dir):
    a = multiset(tuple(r) for r in jobs.add_feature_expr(spark, sf_dir)
                 .select("id", "tot_claim_cnt_l180").collect())
    b = multiset(tuple(r) for r in jobs.add_feature_udf(spark, sf_dir)
                 .select("id", "tot_claim_cnt_l180").collect())
    assert a == b


def test_monthly_summary_and_bank_exposure(spark, sf_dir):
    raws = raw_rows(sf_dir)
    as_of = dt.date(2024, 2, 14)
    want = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for _, a, c in raws:
        ts = model.parse_date_text(a)
        month = ts.date().replace(day=1) if ts else None
        typed = model.typed_claims(c)
        w = want[month]
        w[0] += 1
        if c is None or c.strip() == "":
            w[1] += 1
        elif typed is None:
            w[2] += 1
        w[3] += len(typed or [])
        w[4] += model.tot_claim_cnt(typed, as_of) > 0
    got = {r.application_month: [r.applications, r.blank_contracts, r.invalid_contracts,
                                 r.claims, r.applications_with_recent_claims]
           for r in jobs.application_monthly_summary(spark, sf_dir).collect()}
    assert got == dict(want)
    exp = collections.defaultdict(lambda: [0, set(), None])
    for i, _, c in raws:
        for cl in model.typed_claims(c) or []:
            if cl[2] is None:
                continue
            e = exp[(cl[3], cl[2].replace(day=1))]
            e[0] += 1
            e[1].add(i)
            if cl[5] is not None:
                e[2] = (e[2] or 0.0) + cl[5]
    got = {(r.bank, r.contract_month): (r.disbursed_claims, r.applications, r.total_loan_summa)
           for r in jobs.claim_bank_exposure_by_month(spark, sf_dir).collect()}
    assert set(got) == set(exp)
    for k, (n, ids, total) in exp.items():
        g = got[k]
        assert g[0] == n and g[1] == len(ids)
        assert (g[2] is None and total is None) or abs(g[2] - total) <= 1e-6 * max(1.0, abs(total))


def test_json_null_values_do_not_void_the_list(spark):
    # Made-up cells: JSON nulls next to valid values, and an impossible date next to a null.
    from ledgerlens.operators import applications as ops
    from ledgerlens.schemas import LOAN_APPLICATIONS_RAW
    cells = [(1, None, '[{"claim_id": 1, "bank": null, "claim_date": "01.02.2024", "summa": 10}]'),
             (2, None, '{"claim_id": null, "claim_date": "31.02.2024", "bank": null}'),
             (3, None, '[{"tags": [null], "comment": null}]')]
    raw = spark.createDataFrame(cells, LOAN_APPLICATIONS_RAW)
    got = {r.id: r.claims for r in ops.normalize_claims(raw).collect()}
    assert got[1] is not None and got[1][0].bank is None and got[1][0].summa == 10.0
    assert got[2] is None
    assert got[3] is not None and got[3][0].claim_id is None
    for cells_id, text in ((i, c) for i, _, c in cells):
        assert (model.typed_claims(text) is None) == (got[cells_id] is None)


def test_feature_drift_by_month(spark, sf_dir):
    scored = [tuple(r) for r in jobs.scored_applications(spark, sf_dir).collect()]
    names = ("tot_claim_cnt_l180", "disb_bank_loan_wo_tbc", "day_sinlastloan")
    groups = collections.defaultdict(list)
    for row in scored:
        month = row[1].date().replace(day=1) if row[1] else None
        for k, n in enumerate(names):
            groups[(month, n)].append(row[2 + k])
    got = {(r.application_month, r.feature): r for r in jobs.feature_drift_by_month(spark, sf_dir).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        r = got[key]
        real = [float(v) for v in vals if v is not None and v not in (-3, -1)]
        assert r.applications == len(vals)
        assert (r.mean_value is None and not real) or abs(r.mean_value - sum(real) / len(real)) < 1e-6
        assert abs(r.no_claims_share - sum(v == -3 for v in vals) / len(vals)) < 1e-12
        assert abs(r.no_qualifying_share - sum(v == -1 for v in vals) / len(vals)) < 1e-12
