"""Property test: the Spark features agree with the plain-Python model on random claim lists
(invented ids, dates, banks and amounts), whatever the partitioning."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import claims_model as model
from ledgerlens.operators import applications as ops
from ledgerlens.schemas import LOAN_APPLICATIONS_RAW

AS_OF = dt.date(2024, 2, 14)
dates = st.one_of(st.just(""), st.dates(dt.date(2015, 1, 1), dt.date(2024, 3, 1)).map(
    lambda d: d.strftime("%d.%m.%Y")), st.sampled_from(["31.02.2021", "2023-01-05", " "]))
claim = st.fixed_dictionaries({
    "claim_id": st.one_of(st.none(), st.integers(1, 5), st.sampled_from(["1", "2", "", "  "])),
    "claim_date": dates, "contract_date": dates,
    "bank": st.one_of(st.none(), st.sampled_from(["TBC", "LIZ", "lom", " 003", "", "SUG", "MKO"])),
    "summa": st.one_of(st.none(), st.just(""), st.integers(0, 10 ** 6),
                       st.sampled_from(["250", "12.5", "x"])),
    "loan_summa": st.one_of(st.just(""), st.integers(0, 10 ** 5), st.floats(0, 1e5, allow_nan=False)),
})
cell = st.one_of(st.none(), st.just(""), st.just("[]"), st.just("[null]"),
                 st.lists(claim, max_size=6).map(json.dumps), claim.map(json.dumps),
                 st.lists(claim, min_size=1, max_size=3).map(lambda c: json.dumps(c) + " x"))
stamp = st.one_of(st.none(), st.just("n/a"), st.datetimes(dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 13))
                  .map(lambda t: t.strftime("%Y-%m-%dT%H:%M:%S+04:00")))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(stamp, cell), min_size=1, max_size=40), parts=st.integers(1, 5))
def test_features_match_model(spark, rows, parts):
    raw = spark.createDataFrame([(i, a, c) for i, (a, c) in enumerate(rows)],
                                LOAN_APPLICATIONS_RAW).repartition(parts)
    scored = ops.with_credit_features(ops.parse_applications(raw), AS_OF, days_reference="own")
    got = {r.id: (r.tot_claim_cnt_l180, r.disb_bank_loan_wo_tbc, r.day_sinlastloan)
           for r in scored.collect()}
    for i, (a, c) in enumerate(rows):
        typed = model.typed_claims(c)
        want = (model.tot_claim_cnt(typed, AS_OF), model.disb_exposure(typed),
                model.days_since(typed, model.parse_date_text(a)))
        g = got[i]
        assert g[0] == want[0] and g[2] == want[2], (c, g, want)
        assert abs(g[1] - want[1]) <= 1e-9 * max(1.0, abs(want[1])), (c, g, want)
