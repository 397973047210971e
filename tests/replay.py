"""A plain-Python serial model of cart and checkout requests, served one at a time in seq order."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

INT = re.compile(r"^-?[0-9]+$")


def obj(body):
    if body is None:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def text(v):
    """A body value as the text a form field carries: strings as they are, other JSON as JSON."""
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def as_int(raw):
    return int(raw) if raw is not None and INT.match(raw) else None


def blank(v):
    return v is None or v == ""


def replay_cart(requests, cart_rows, products, after=None):
    """Serve cart requests in seq order; ``after`` (a dict) receives each add's or update's quantity after it."""
    stock = {p["p_id"]: (p["quantity"] or 0) for p in products}
    after = {} if after is None else after
    cart = {}
    for c in sorted(cart_rows, key=lambda c: c["cart_id"]):
        cart.setdefault((c["customer_id"], c["product_id"]), c["quantity"] or 0)
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        route, who, b = r["route"], r["actor_id"], obj(r["body"])
        if route == "POST /api/cart/add":
            if b is None:
                out[r["seq"]] = ("bad_request", 0)
                continue
            pid, raw = text(b.get("product_id")), text(b.get("quantity"))
            q = as_int(raw)
            key = (who, pid)
            if blank(pid) or blank(raw) or q == 0:
                res = ("missing_field", 0)
            elif q is None or q < 1:
                res = ("invalid_quantity", 0)
            elif pid not in stock:
                res = ("product_not_found", 0)
            elif q > stock[pid]:
                res = ("insufficient_stock", 0)
            elif key in cart and cart[key] + q > stock[pid]:
                res = ("exceeds_stock", 0)
            else:
                res = ("updated" if key in cart else "added", 1)
                cart[key] = cart.get(key, 0) + q
            out[r["seq"]] = res
            after[r["seq"]] = cart.get(key) if not blank(pid) else None
        elif route == "PUT /api/cart/update":
            if b is None:
                out[r["seq"]] = ("bad_request", 0)
                continue
            pid, raw = text(b.get("product_id")), text(b.get("quantity"))
            q = as_int(raw)
            key = (who, pid)
            if blank(pid) or "quantity" not in b:
                res = ("missing_field", 0)
            elif q is None or q < 0:
                res = ("invalid_quantity", 0)
            elif q == 0:
                res = ("removed", 1 if key in cart else 0)
                cart.pop(key, None)
            elif pid not in stock:
                res = ("product_not_found", 0)
            elif q > stock[pid]:
                res = ("insufficient_stock", 0)
            elif key not in cart:
                res = ("not_in_cart", 0)
            else:
                res = ("updated", 1)
                cart[key] = q
            out[r["seq"]] = res
            after[r["seq"]] = cart.get(key) if not blank(pid) else None
        elif route == "DELETE /api/cart/remove/:product_id":
            key = (who, r["path_id"])
            out[r["seq"]] = ("removed", 1) if cart.pop(key, None) is not None else ("not_found", 0)
        elif route == "DELETE /api/cart/clear":
            gone = [k for k in cart if k[0] == who]
            for k in gone:
                del cart[k]
            out[r["seq"]] = ("cleared", len(gone))
        elif route == "POST /api/cart/sync":
            items = b.get("items") if b is not None else None
            if not isinstance(items, list):
                out[r["seq"]] = ("bad_request", 0)
                continue
            synced = 0
            for it in items:
                it = it if isinstance(it, dict) else {}
                pid, raw = text(it.get("product_id")), text(it.get("quantity"))
                q = as_int(raw)
                if blank(pid) or blank(raw) or q is None or q == 0 or pid not in stock:
                    continue
                q = min(q, stock[pid])
                if q <= 0:
                    continue
                key = (who, pid)
                cart[key] = min(cart[key] + q, stock[pid]) if key in cart else q
                synced += 1
            out[r["seq"]] = ("synced", synced)
    return out, cart


def cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def replay_checkout(requests, cart_rows, products, details=None, sold=None):
    """Serve checkouts in seq order; ``details`` gets (product, available, requested) of each
    insufficient-stock rejection, ``sold`` the units sold per product."""
    details = {} if details is None else details
    sold = {} if sold is None else sold
    prod = {p["p_id"]: p for p in products}
    left = {p["p_id"]: (p["quantity"] or 0) for p in products}
    carts = {}
    for c in cart_rows:
        if c["product_id"] in prod:
            carts.setdefault(c["customer_id"], []).append(dict(c, quantity=c["quantity"] or 0))
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        b = obj(r["body"])
        who = r["actor_id"]
        if b is None:
            out[r["seq"]] = ("bad_request", None)
            continue
        if blank(text(b.get("shipping_address"))):
            out[r["seq"]] = ("missing_address", None)
            continue
        lines = carts.get(who) or []
        if not lines:
            out[r["seq"]] = ("empty_cart", None)
            continue
        short = sorted(c["product_id"] for c in lines if c["quantity"] > left[c["product_id"]])
        if short:
            c = next(c for c in lines if c["product_id"] == short[0])
            details[r["seq"]] = (short[0], left[short[0]], c["quantity"])
            out[r["seq"]] = ("insufficient_stock", None)
            continue
        total = Decimal(0)
        for c in lines:
            left[c["product_id"]] -= c["quantity"]
            sold[c["product_id"]] = sold.get(c["product_id"], 0) + c["quantity"]
            p = prod[c["product_id"]]
            total += p["price"] * (100 - (p["discount"] or 0)) * Decimal("0.01") * c["quantity"]
        carts[who] = []
        out[r["seq"]] = ("placed", cents(total))
    return out


LEAD_DEC = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
LEAD_INT = re.compile(r"^\s*[+-]?[0-9]+")


def replay_status(requests, headers, lines):
    orders = {h["order_id"] for h in headers}
    pairs = {}
    for l in lines:
        pairs[(l["shopkeeper_id"], l["order_id"])] = pairs.get((l["shopkeeper_id"], l["order_id"]), 0) + 1
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        b, route = obj(r["body"]), r["route"]
        if b is None:
            out[r["seq"]] = ("bad_request", 0)
        elif route.startswith("PUT /api/shopkeeper"):
            n = pairs.get((r["actor_id"], r["path_id"]))
            if text(b.get("status")) not in ("processing", "shipped", "cancelled"):
                out[r["seq"]] = ("invalid_status", 0)
            else:
                out[r["seq"]] = ("updated", n) if n else ("not_found", 0)
        else:
            field, allowed = (("payment_status", ("pending", "paid", "failed")) if route.endswith("payment")
                              else ("status", ("pending", "processing", "shipped", "delivered", "cancelled")))
            if text(b.get(field)) not in allowed:
                out[r["seq"]] = ("invalid_status", 0)
            else:
                out[r["seq"]] = ("updated", 1) if r["path_id"] in orders else ("not_found", 0)
    return out


def replay_admin(requests, sellers, products, customers, items, headers, cart_rows=(), seller_lines=(),
                 counts=None):
    """Serve admin requests in seq order; ``counts`` gets each deletion's removed-row counts."""
    counts = {} if counts is None else counts
    cart_rows = list(cart_rows)
    lines_of = {}
    for l in seller_lines:
        lines_of[l["shopkeeper_id"]] = lines_of.get(l["shopkeeper_id"], 0) + 1
    sellers = {s["id"] for s in sellers}
    prods = {p["p_id"]: p["shopkeeper_id"] for p in products}
    buyers = {c["id"] for c in customers}
    item_products = [i["product_id"] for i in items]
    buyers_with_orders = {h["customer_id"] for h in headers}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        route, t = r["route"], r["path_id"]
        if route.endswith("/approve") or route.endswith("/reject"):
            out[r["seq"]] = (("approved" if route.endswith("/approve") else "rejected"), 1) if t in sellers \
                else ("not_found", 0)
        elif route == "PUT /api/admin/products/:id":
            b = obj(r["body"])
            if b is None:
                out[r["seq"]] = ("bad_request", 0)
                continue
            val = {k: text(b.get(k)) for k in b}
            applies = {k: not blank(val.get(k)) for k in ("pname", "category", "price")}
            applies.update({k: k in b for k in ("description", "discount", "quantity", "size")})
            applies["image"] = not blank(val.get("file_name"))
            if not any(applies.values()):
                out[r["seq"]] = ("no_fields", 0)
            elif any(applies[k] and not (LEAD_INT if k == "quantity" else LEAD_DEC).match(val.get(k) or "")
                     for k in ("price", "discount", "quantity")):
                out[r["seq"]] = ("invalid_number", 0)
            else:
                out[r["seq"]] = ("updated", 1) if t in prods else ("not_found", 0)
        elif route == "DELETE /api/admin/products/:id":
            if t in item_products:
                out[r["seq"]] = ("has_orders", 0)
            elif t not in prods:
                out[r["seq"]] = ("not_found", 0)
            else:
                del prods[t]
                counts[r["seq"]] = sum(1 for c in cart_rows if c["product_id"] == t)
                cart_rows = [c for c in cart_rows if c["product_id"] != t]
                out[r["seq"]] = ("deleted", 1)
        elif route == "DELETE /api/admin/customers/:id":
            if t in buyers_with_orders:
                out[r["seq"]] = ("has_orders", 0)
            elif t not in buyers:
                out[r["seq"]] = ("not_found", 0)
            else:
                buyers.discard(t)
                counts[r["seq"]] = sum(1 for c in cart_rows if c["customer_id"] == t)
                cart_rows = [c for c in cart_rows if c["customer_id"] != t]
                out[r["seq"]] = ("deleted", 1)
        elif route == "DELETE /api/admin/shopkeepers/:id":
            if t not in sellers:
                out[r["seq"]] = ("not_found", 0)
                continue
            sellers.discard(t)
            gone = {p for p, s in prods.items() if s == t}
            for p in gone:
                del prods[p]
            counts[r["seq"]] = (len(gone), sum(1 for p in item_products if p in gone), lines_of.get(t, 0))
            item_products = [p for p in item_products if p not in gone]
            cart_rows = [c for c in cart_rows if c["product_id"] not in gone]
            out[r["seq"]] = ("deleted", 1)
    return out


def _max_suffix(ids, prefix, start):
    nums = [int(i[len(prefix):]) for i in ids if i and re.fullmatch(prefix + r"[0-9]+", i)]
    return max(nums) if nums else start - 1


def replay_signups(requests, admins, customers, sellers):
    emails = {a["email"].lower() for a in admins + customers + sellers if a["email"] is not None}
    regs = {s["registration_no"].lower() for s in sellers if s["registration_no"] is not None}
    top = {"customer": _max_suffix([c["id"] for c in customers], "C", 11111),
           "shopkeeper": _max_suffix([s["id"] for s in sellers], "S", 1111)}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        b = obj(r["body"])
        if b is None:
            out[r["seq"]] = ("bad_request", None)
            continue
        f = {k: text(b.get(k)) for k in ("role", "full_name", "email", "mobile", "shop_name", "shop_address",
                                         "registration_no")}
        role = (f["role"] or "").lower()
        if blank(f["role"]) or blank(f["full_name"]) or blank(f["email"]):
            res = ("missing_field", None)
        elif f["email"].lower() in emails:
            res = ("email_taken", None)
        elif role not in ("customer", "shopkeeper"):
            res = ("invalid_role", None)
        elif role == "shopkeeper" and any(blank(f[k]) for k in ("mobile", "shop_name", "shop_address",
                                                                 "registration_no")):
            res = ("missing_field", None)
        elif role == "shopkeeper" and f["registration_no"].lower() in regs:
            res = ("registration_taken", None)
        else:
            top[role] += 1
            res = ("created", ("C" if role == "customer" else "S") + str(top[role]))
            emails.add(f["email"].lower())
            if role == "shopkeeper":
                regs.add(f["registration_no"].lower())
        out[r["seq"]] = res
    return out


def lead_int(v):
    m = re.match(r"^\s*([+-]?[0-9]+)", v) if v is not None else None
    return int(m.group(1)) if m else None


def replay_uploads(requests, sellers, products):
    known = {s["id"] for s in sellers}
    top = _max_suffix([p["p_id"] for p in products], "P", 1111)
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        b = obj(r["body"])
        if b is None:
            out[r["seq"]] = ("bad_request", None, None, None)
            continue
        f = {k: text(b.get(k)) for k in ("shopkeeper_id", "pname", "category", "price", "discount",
                                         "direct_quantity", "quantities")}
        sizes = b.get("sizes")
        sizes = [text(s) for s in sizes] if isinstance(sizes, list) else None
        sid = f["shopkeeper_id"]
        if blank(sid) or not sid.startswith("S"):
            out[r["seq"]] = ("invalid_seller", None, None, None)
        elif blank(f["pname"]) or blank(f["category"]) or blank(f["price"]):
            out[r["seq"]] = ("missing_field", None, None, None)
        elif not LEAD_DEC.match(f["price"]) or (not blank(f["discount"]) and not LEAD_DEC.match(f["discount"])):
            out[r["seq"]] = ("invalid_number", None, None, None)
        elif sid not in known:
            out[r["seq"]] = ("seller_not_found", None, None, None)
        else:
            if not blank(f["direct_quantity"]):
                q = lead_int(f["direct_quantity"])
            elif not blank(f["quantities"]):
                qm = obj(f["quantities"])
                q = 1 if qm is None else sum(lead_int(text(qm.get(s))) or 0 for s in (sizes or []))
            else:
                q = 1
            q = 1 if q is None or q < 1 else q
            top += 1
            out[r["seq"]] = ("created", f"P{top}", q, ", ".join(sizes) if sizes else "One Size")
    return out


WHOLE = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
WHOLE_INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def validate_upload(body, category_sizes):
    b = obj(body)
    if b is None:
        return ["bad_request"]
    f = {k: text(b.get(k)) for k in ("pname", "category", "price", "discount", "direct_quantity", "quantities",
                                     "file_name")}
    sizes = b.get("sizes")
    sizes = [text(s) for s in sizes] if isinstance(sizes, list) else []
    allowed = category_sizes.get(f["category"])
    codes = set()
    if allowed is None:
        codes.add("bad_category")
    if any(s != "One Size" and s not in (allowed or []) for s in sizes):
        codes.add("bad_size")
    if not (f["price"] is not None and WHOLE.match(f["price"]) and Decimal(f["price"].strip()) >= 1):
        codes.add("bad_price")
    d = f["discount"]
    if not blank(d) and not (WHOLE.match(d) and 0 <= Decimal(d.strip()) <= 100):
        codes.add("bad_discount")
    if not blank(f["direct_quantity"]):
        dq = f["direct_quantity"]
        if not (WHOLE_INT.match(dq) and int(dq) >= 1):
            codes.add("bad_quantity")
    else:
        qm = obj(f["quantities"]) if not blank(f["quantities"]) else None
        if not blank(f["quantities"]) and qm is None:
            codes.add("bad_quantity")
        for s in sizes:
            v = text((qm or {}).get(s))
            if not (v is not None and WHOLE_INT.match(v) and int(v) >= 1):
                codes.add("bad_quantity")
    if blank(f["pname"]):
        codes.add("missing_name")
    if blank(f["file_name"]):
        codes.add("missing_image")
    return sorted(codes)


def expand_upload(body, category_sizes):
    b = obj(body)
    if b is None:
        return None
    direct, quantities = text(b.get("direct_quantity")), text(b.get("quantities"))
    sizes = b.get("sizes")

    def at_least_one(q):
        return 1 if q is None or q < 1 else q

    if not blank(direct):
        return {("One Size", at_least_one(lead_int(direct)))}
    if sizes is None:
        allowed = category_sizes.get(text(b.get("category")))
        return {(s, 10) for s in allowed} if allowed is not None else {("One Size", 10)}
    if sizes == []:
        return {("One Size", 10)}
    qm = obj(quantities) if quantities is not None else None
    return {(text(s), at_least_one(lead_int(text((qm or {}).get(text(s)))))) for s in sizes}
