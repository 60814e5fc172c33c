"""Plain-Python sequential model of the product change feed, for tests."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
INT = re.compile(r"^[+-]?[0-9]+$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _strip(v):
    return None if v is None else re.sub(r"^\s+|\s+$", "", v)


def _dec(v):
    if v is None or not DEC.match(v):
        return None
    d = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal("100000000") else None


def _int(v, bits=32):
    if v is None or not INT.match(v):
        return None
    i = int(v)
    return i if -(2 ** (bits - 1)) <= i < 2 ** (bits - 1) else None


def _date(v):
    if v is None or not DATE.match(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def bad_value(c):
    action = c["action"]
    name = _strip(c["medicine_name"])
    if name is None or name == "":
        return True
    for key, parse in (("price", _dec), ("stock", _int), ("expiry_date", _date)):
        v = _strip(c[key])
        if v is not None and parse(v) is None:
            return True
    sup = _strip(c["supplier_id"])
    if sup not in (None, "") and _int(sup, 64) is None:
        return True
    cost = _strip(c["purchase_price"])
    if cost is not None and not (action == "add" and cost == "") and _dec(cost) is None:
        return True
    mn = _strip(c["minimum_stock_level"])
    if action == "add" and mn not in (None, "") and _int(mn) is None:
        return True
    p, s = _dec(_strip(c["price"]) or "x"), _int(_strip(c["stock"]) or "x")
    return (p is not None and p < 0) or (s is not None and s < 0)


def apply(changes, products, referenced):
    """changes: dict rows; products: id -> (store_id, barcode); referenced: set of ids.
    Returns change_id -> reason (None when applied)."""
    alive = dict(products)
    seen = set()
    out = {}
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        action = (_strip(c["action"]) or "").lower() if c["action"] is not None else None
        code = _strip(c["barcode"])
        code = None if code == "" else code
        mid = c["medicine_id"]
        reason = None
        if action not in ("add", "update", "delete"):
            reason = "bad_action"
        elif action in ("update", "delete") and (mid not in alive or alive[mid][0] != c["store_id"]):
            reason = "unknown_product"
        elif action != "delete" and bad_value(dict(c, action=action)):
            reason = "bad_value"
        elif action != "delete" and code is not None and any(
                b == code and k != mid for k, (_, b) in alive.items()):
            reason = "duplicate_barcode"
        elif action == "delete" and mid in referenced:
            reason = "referenced"
        if reason is None:
            if action == "add":
                alive[("new", c["change_id"])] = (c["store_id"], code)
            elif action == "update":
                alive[mid] = (alive[mid][0], code)
            else:
                del alive[mid]
        out[c["change_id"]] = reason
    return out
