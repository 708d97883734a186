"""Plain-Python statement of how a payload yields people, used to check the Spark jobs.

It parses each payload with the standard library and applies the person rules directly, so it
shares no code with the Spark implementation. Only small test inputs go through it.
"""

from __future__ import annotations

import json
import math

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

PERSON = {
    "gender": "s",
    "name": {"title": "s", "first": "s", "last": "s"},
    "location": {
        "street": {"number": "i", "name": "s"},
        "city": "s",
        "state": "s",
        "country": "s",
        "postcode": "s",
        "coordinates": {"latitude": "s", "longitude": "s"},
        "timezone": {"offset": "s", "description": "s"},
    },
    "email": "s",
    "login": {"uuid": "s", "username": "s"},
    "dob": {"date": "s", "age": "i"},
    "registered": {"date": "s", "age": "i"},
    "phone": "s",
    "cell": "s",
}


def _reject_constant(name):
    raise ValueError(name)


def loads(text):
    """Strict JSON: no NaN or Infinity literals; raises ValueError on anything invalid."""
    return json.loads(text, parse_constant=_reject_constant)


def person_elements(value: bytes | None):
    """The list of elements of ``results`` when the message gives people, else None."""
    if value is None:
        return None
    try:
        doc = loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(doc, dict):
        return None
    res = doc.get("results")
    if not isinstance(res, list):
        return None
    if not all(e is None or isinstance(e, dict) for e in res):
        return None
    return res


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v) if math.isfinite(v) else None
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _int(v):
    if isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX:
        return v
    return None


def convert(v, spec):
    """Apply the declared type ``spec`` to a JSON value."""
    if isinstance(spec, dict):
        if not isinstance(v, dict):
            return None
        return {k: convert(v.get(k), s) for k, s in spec.items()}
    if spec == "i":
        return _int(v)
    return _text(v)


def person_spec(int_postcode: bool = False):
    spec = json.loads(json.dumps(PERSON))
    if int_postcode:
        spec["location"]["postcode"] = "i"
    return spec


def leaf(p, path):
    cur = p
    for part in path.split("."):
        if cur is None:
            return None
        cur = cur.get(part)
    return cur


FLAT = [
    ("gender", "gender"), ("title", "name.title"), ("first", "name.first"), ("last", "name.last"),
    ("street_name", "location.street.name"), ("street_number", "location.street.number"),
    ("city", "location.city"), ("state", "location.state"), ("country", "location.country"),
    ("postcode", "location.postcode"), ("email", "email"), ("username", "login.username"),
    ("phone", "phone"), ("cell", "cell"),
]


def flat_people(rows, int_postcode: bool = False):
    """rows: iterable of (partition, offset, value). Yields flat tuples with lineage."""
    spec = person_spec(int_postcode)
    for part, off, value in rows:
        elems = person_elements(value)
        if elems is None:
            continue
        for pos, e in enumerate(elems):
            p = convert(e, spec) if e is not None else None
            yield (part, off, pos) + tuple(leaf(p, path) for _, path in FLAT)


def rejection(value: bytes | None):
    """The quarantine reason of a message, or None when it gives people."""
    if value is None:
        return "null_value"
    if len(value) == 0:
        return "empty_value"
    try:
        doc = loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "not_json"
    if not isinstance(doc, dict):
        return "not_object"
    res = doc.get("results")
    if res is None:
        return "no_results"
    if not isinstance(res, list) or not all(e is None or isinstance(e, dict) for e in res):
        return "bad_results"
    if not res:
        return "empty_results"
    return None
