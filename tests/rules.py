"""Plain-Python statements of the parsing rules, for checking the Spark jobs."""

import decimal
import json

D = decimal.Decimal


def _refuse(_text):
    raise ValueError("not standard JSON")


def json_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text, parse_float=D, parse_int=int, parse_constant=_refuse)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def money(value, integer_digits=16):
    if isinstance(value, bool) or not isinstance(value, (int, D)):
        return "bad"
    q = D(value).quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP)
    return "bad" if abs(q) >= D(10) ** integer_digits else q


def parse_request(body):
    o = json_object(body)
    if o is None:
        return None
    out = {}
    for k in ("account_id", "currency", "transaction_type", "description"):
        v = o.get(k)
        if v is not None and not isinstance(v, str):
            return None
        out[k] = v
    a = o.get("amount")
    if a is not None:
        a = money(a)
        if a == "bad":
            return None
    out["amount"] = a
    return out
