"""Applications linked by shared claims, and flat claims with declared further fields. Cells written
out here are made up for the tests."""

import json

import pytest

import claims_model as model
from conftest import duck_for
from ledgerlens.operators import applications as ops
from ledgerlens.operators import components
from ledgerlens.plans import application_jobs

FIELDS = application_jobs.MORE_CLAIM_FIELDS


def plain(value):
    if hasattr(value, "asDict"):
        return tuple(plain(v) for v in value)
    return [plain(v) for v in value] if isinstance(value, list) else value


def further(claim):
    """The further fields of a claim by plain Python."""
    text = model._as_text
    comment, tags, box = claim.get("comment"), claim.get("tags"), claim.get("collateral")
    value = box.get("value") if isinstance(box, dict) else None
    return (claim.get("overdue") if isinstance(claim.get("overdue"), bool) else None, model._amount(claim.get("rate")),
            None if model._blank(comment) else text(comment), [text(t) for t in tags] if isinstance(tags, list) else None,
            (text(box.get("kind")), float(value) if isinstance(value, model._Num) else None) if isinstance(box, dict) else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_fields_equal_plain_python(spark, data_root, folder):
    want = []
    for i, cell in duck_for(f"{data_root}/{folder}").sql("SELECT id, contracts FROM loan_applications").fetchall():
        if (claims := model.typed_claims(cell)) is not None:
            want += [(i, at, *typed, *further(claim)) for at, (typed, claim) in enumerate(zip(claims, model.load_claim_objects(cell)))]
    rows = application_jobs.flatten_claims_all_fields(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(repr, want)) == sorted(repr(tuple(plain(v) for v in row)) for row in rows)
    assert any(row.collateral for row in rows) and any(row.tags for row in rows)


CELLS = {
    '[{"overdue":"true","rate":"2.5","comment":"31.01.2020","tags":"[1]","collateral":{"kind":" ","value":"3"}}]':
        [(None, 2.5, "31.01.2020", None, (" ", None))],
    '[{"overdue":1,"rate":"abc","comment":5,"tags":{"a":1},"collateral":[1]},{"tags":["ok",1,null,{"b":2}]}]':
        [(None, None, "5", None, None), (None, None, None, ["ok", "1", None, '{"b":2}'], None)],
    '{"overdue":true,"overdue":false,"rate":null,"tags":[],"collateral":{"kind":"a","kind":"b","value":"NaN"},"Overdue":true}':
        [(False, None, None, [], ("b", None))],
    '{"overdue":"","rate":" ","comment":" ","tags":"","collateral":""}': [(None,) * 5],
    '[null]': [], '[]': [], '{"tags":["x"]} x': [], None: [],
}


def test_a_value_that_does_not_fit_is_null_by_itself(spark):
    rows = [(i, None, cell) for i, cell in enumerate(CELLS)]
    raw = spark.createDataFrame(rows, "id long, application_date string, contracts string")
    got = ops.flatten_claims_with(raw, FIELDS).orderBy("id", "position").collect()
    assert [tuple(plain(row[name]) for name in FIELDS) for row in got] == [claim for cell in CELLS.values() for claim in cell]
    assert ops.flatten_claims_with(raw, {}).schema == ops.flatten_claims(ops.parse_applications(raw)).schema
    with pytest.raises(ValueError):
        ops.flatten_claims_with(raw, {"bank": "string"})


def brute_groups(claims):
    """Groups of ids by repeated merging; ``claims`` maps each id to its claim ids."""
    group = {i: i for i in claims}
    by_claim = {}
    for i, held in claims.items():
        for claim in held:
            by_claim.setdefault(claim, []).append(i)
    changed = True
    while changed:
        changed = False
        for ids in by_claim.values():
            least = min(group[i] for i in ids)
            for i in ids:
                changed |= group[i] != least
                group[i] = least
    sizes = {}
    for root in group.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {(i, root, sizes[root]) for i, root in group.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linked_applications_equal_brute_force(spark, data_root, folder):
    claims = {}
    for i, cell in duck_for(f"{data_root}/{folder}").sql("SELECT id, contracts FROM loan_applications").fetchall():
        claims.setdefault(i, set()).update(c[0] for c in model.typed_claims(cell) or [] if c[0] is not None)
    got = [tuple(row) for row in application_jobs.linked_applications(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(claims) and set(got) == brute_groups(claims)


def test_a_long_chain_and_a_common_claim(spark):
    held = {i: [f"link{i}", f"link{i + 1}"] for i in range(31)}
    held |= {i: ["common", None] for i in range(100, 400)} | {500: [None], 501: [None], 502: []}
    rows = [(i, None, json.dumps([{"claim_id": c} for c in claims])) for i, claims in held.items()] + [(502, None, None)]
    raw = spark.createDataFrame(rows, "id long, application_date string, contracts string")
    got = ops.linked_applications(raw, ops.flatten_claims(ops.parse_applications(raw)))
    assert {tuple(row) for row in got.collect()} == brute_groups({i: {c for c in claims if c} for i, claims in held.items()})


def test_components_ignore_loops_and_repeats(spark):
    links = spark.createDataFrame([(50, 50), (70, 60), (60, 70), (None, 60)], "a long, b long")
    assert {tuple(row) for row in components.connected_components(links).collect()} == {(70, 60), (60, 60)}
