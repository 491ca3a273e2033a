"""A plain-Python model of application parsing and the credit features, written from the rules
the library documents, used as a brute-force check of the Spark expressions."""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
                 r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?"
                 r"(?:Z|[+-][0-9]{2}:[0-9]{2})?)?")
DMY = re.compile(r"([0-2][0-9]|3[0-1])\.(0[1-9]|1[0-2])\.([0-9]{4})")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
FIELDS = ("claim_id", "claim_date", "contract_date", "bank", "summa", "loan_summa")


def parse_date_text(text):
    if text is None:
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


class _Num(str):
    """A JSON number kept as its literal text."""


def _reject_constant(name):
    raise ValueError(name)


def load_claim_objects(text):
    if text is None or text.strip() == "" or not text.strip(" \t\r\n"):
        return None
    try:
        value = json.loads(text, parse_float=_Num, parse_int=_Num,
                           parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if isinstance(value, dict):
        return [value]
    if isinstance(value, list) and all(isinstance(v, dict) for v in value):
        return value
    return None


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, _Num):
        return str(float(v)) if ("." in v or "e" in v.lower()) else str(int(v))
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def raw_claims(text):
    objs = load_claim_objects(text)
    if objs is None:
        return None
    return [tuple(_as_text(o.get(f)) for f in FIELDS) for o in objs]


def _dmy(v):
    if not isinstance(v, str) or isinstance(v, _Num):
        return None
    m = DMY.fullmatch(v)
    if not m:
        return None
    try:
        d = dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None
    return d


def _impossible(v):
    return (isinstance(v, str) and not isinstance(v, _Num) and DMY.fullmatch(v) is not None
            and _dmy(v) is None)


def _blank(v):
    return v is None or (isinstance(v, str) and not isinstance(v, _Num) and v.strip() == "")


def _amount(v):
    t = _as_text(v)
    if t is None or isinstance(v, bool) or not NUMBER.fullmatch(t):
        return None
    return float(t)


def typed_claims(text):
    objs = load_claim_objects(text)
    if objs is None:
        return None
    if any(_impossible(v) for o in objs for v in o.values()):
        return None
    out = []
    for o in objs:
        cid = o.get("claim_id")
        bank = o.get("bank")
        out.append((None if _blank(cid) else _as_text(cid), _dmy(o.get("claim_date")),
                    _dmy(o.get("contract_date")), None if _blank(bank) else _as_text(bank),
                    _amount(o.get("summa")), _amount(o.get("loan_summa"))))
    return out


def tot_claim_cnt(claims, as_of):
    if not claims:
        return -3
    ids = {c[0] for c in claims if c[1] is not None and (as_of - c[1]).days < 180}
    return len(ids) if ids else -3


def disb_exposure(claims):
    if not claims:
        return -3.0
    q = [c[5] for c in claims if c[2] is not None and c[5] is not None and c[3] is not None
         and c[3] not in ("LIZ", "LOM", "MKO", "SUG")]
    return float(sum(q)) if q else -1.0


def days_since(claims, ref, field=1):
    if not claims:
        return -3
    d = [c[field] for c in claims if c[4] is not None and c[field] is not None]
    if not d:
        return -1
    if ref is None:
        return None
    return (ref.date() - max(d)).days
