"""Plain-Python models of request parsing and sequential cart admission, for tests."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

WALK_IN = "Walk-in Customer"


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) or (
        isinstance(v, float) and v.is_integer())


def _quantity(q):
    if isinstance(q, bool):
        return None
    if isinstance(q, (int, float)) and float(q).is_integer() and q > 0:
        return int(q)
    if isinstance(q, str) and re.fullmatch(r"[0-9]+", q) and int(q) > 0:
        return int(q)
    return None


def parse(body):
    """(reason, fields) of one raw body; fields is None when rejected."""
    try:
        doc = json.loads(body)
    except ValueError:
        return "bad_request", None
    if not isinstance(doc, dict):
        return "bad_request", None
    discount = Decimal("0")
    if "discount" in doc and doc["discount"] is not None and doc["discount"] != "":
        d = doc["discount"]
        if isinstance(d, bool):
            return "bad_request", None
        try:
            discount = Decimal(str(d).strip()) if isinstance(d, str) else Decimal(repr(d))
        except InvalidOperation:
            return "bad_request", None
        if not discount.is_finite():
            return "bad_request", None
        discount = discount.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if not doc.get("items"):
        return "empty_cart", None
    items = doc["items"]
    if not isinstance(items, list):
        return "bad_request", None
    typed = []
    for it in items:
        if not isinstance(it, dict) or not _is_int(it.get("medicine_id")):
            return "bad_request", None
        q = _quantity(it.get("quantity"))
        if q is None:
            return "bad_request", None
        typed.append((int(it["medicine_id"]), q))
    return None, {
        "customer_name": doc.get("customer_name", WALK_IN),
        "customer_phone": doc.get("customer_phone", ""),
        "payment_mode": doc.get("payment_mode", "Cash"),
        "discount": discount,
        "items": typed,
    }


def admit(requests, products):
    """Sequential admission. requests: (request_id, store_id, received_at, items) in any order;
    products: medicine_id -> (store_id, price, stock). Returns request_id -> reason or None."""
    stock = {m: s for m, (_, _, s) in products.items()}
    out = {}
    for rid, store, _, items in sorted(requests, key=lambda r: (r[2], r[0])):
        if any(m not in products or products[m][0] != store or products[m][1] is None
               or products[m][2] is None for m, _ in items):
            out[rid] = "unknown_product"
            continue
        need = {}
        for m, q in items:
            need[m] = need.get(m, 0) + q
        if all(d <= stock[m] for m, d in need.items()):
            for m, d in need.items():
                stock[m] -= d
            out[rid] = None
        else:
            out[rid] = "insufficient_stock"
    return out, stock
