"""A plain-Python shop that serves every kind of write request one at a time, with all its tables."""

from __future__ import annotations

import re
from decimal import Decimal

from replay import LEAD_DEC, as_int, blank, cents, lead_int, obj, text

STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")


def extension(name):
    found = re.search(r"\.[^./\\]*$", name or "")
    return found.group(0) if found else ""


def money(value, digits=8):
    found = LEAD_DEC.match(value or "")
    number = cents(Decimal(found.group(0).strip())) if found else None
    return number if number is not None and abs(number) < 10 ** digits else None


def whole(value):
    number = lead_int(value)
    return number if number is not None and abs(number) < 1 << 31 else None


class SerialShop:
    """Tables are dicts by their key; ``serve`` returns a request's outcome and the id that it created."""

    KEYS = {"admins": "id", "customers": "id", "shopkeepers": "id", "products": "p_id", "cart": "cart_id",
            "order_headers": "order_id", "order_items": "order_item_id", "shopkeeper_orders": "id",
            "order_status_history": "history_id"}

    def __init__(self, tables):
        for name, key in self.KEYS.items():
            setattr(self, name, {row[key]: dict(row) for row in tables[name]})

    def next_id(self, table, prefix, start):
        numbers = [int(i[len(prefix):]) for i in getattr(self, table) if re.fullmatch(prefix + "[0-9]+", i)]
        return f"{prefix}{max(numbers, default=start - 1) + 1}"

    def append(self, table, **row):
        rows = getattr(self, table)
        rows[max(rows, default=0) + 1] = row

    def drop(self, table, gone):
        rows = getattr(self, table)
        for key in [key for key, row in rows.items() if gone(row)]:
            del rows[key]

    def serve(self, r):
        body, target, who = obj(r["body"]), r["path_id"], r["actor_id"]
        b = {k: text(v) for k, v in (body or {}).items()}
        steps = {"POST /signup": self.signup, "POST /add-product": self.upload, "POST /api/cart/add": self.add,
                 "PUT /api/cart/update": self.set, "POST /api/order/checkout": self.checkout,
                 "PUT /api/admin/products/:id": self.patch}
        if r["route"] in steps:
            return ("bad_request", None) if body is None else steps[r["route"]](b, body, r)
        if r["route"] == "POST /api/cart/sync":
            items = (body or {}).get("items")
            if not isinstance(items, list):
                return "bad_request", None
            for item in items:
                self.sync(item if isinstance(item, dict) else {}, r)
            return "synced", None
        if r["route"] == "DELETE /api/cart/remove/:product_id":
            line = self.line(who, target)
            if line:
                self.drop("cart", lambda c: c is line)
            return ("removed" if line else "not_found"), None
        if r["route"] == "DELETE /api/cart/clear":
            self.drop("cart", lambda c: c["customer_id"] == who)
            return "cleared", None
        if r["route"].endswith(("/status", "/payment")):
            return ("bad_request", None) if body is None else self.status(b, r)
        if r["route"].endswith(("/approve", "/reject")):
            if target not in self.shopkeepers:
                return "not_found", None
            good = r["route"].endswith("/approve")
            self.shopkeepers[target].update(status="approved" if good else "rejected", verified=good)
            return ("approved" if good else "rejected"), None
        return self.delete(r["route"], target), None

    def line(self, who, product):
        return next((c for c in self.cart.values() if (c["customer_id"], c["product_id"]) == (who, product)), None)

    def signup(self, b, body, r):
        get = b.get
        role, email = (get("role") or "").lower(), get("email")
        everyone = [*self.admins.values(), *self.customers.values(), *self.shopkeepers.values()]
        if blank(get("role")) or blank(get("full_name")) or blank(email):
            return "missing_field", None
        if any((a["email"] or "").lower() == email.lower() for a in everyone):
            return "email_taken", None
        if role not in ("customer", "shopkeeper"):
            return "invalid_role", None
        row = {"full_name": get("full_name"), "email": email, "mobile": get("mobile"), "created_at": r["ts"]}
        if role == "customer":
            key = self.next_id("customers", "C", 11111)
            self.customers[key] = {"id": key, **row}
            return "created", key
        fields = ("mobile", "shop_name", "shop_address", "registration_no")
        if any(blank(get(f)) for f in fields):
            return "missing_field", None
        if any((s["registration_no"] or "").lower() == get("registration_no").lower() for s in self.shopkeepers.values()):
            return "registration_taken", None
        key = self.next_id("shopkeepers", "S", 1111)
        image = None if blank(get("file_name")) else key + extension(get("file_name"))
        self.shopkeepers[key] = {"id": key, **row, **{f: get(f) for f in fields}, "citizenship_image": image,
                                 "status": "pending", "verified": False}
        return "created", key

    def upload(self, b, body, r):
        get, sizes = b.get, body.get("sizes")
        sizes = [text(s) for s in sizes] if isinstance(sizes, list) else []
        if blank(get("shopkeeper_id")) or not get("shopkeeper_id").startswith("S"):
            return "invalid_seller", None
        if blank(get("pname")) or blank(get("category")) or blank(get("price")):
            return "missing_field", None
        discount = Decimal("0.00") if blank(get("discount")) else money(get("discount"), 3)
        if money(get("price")) is None or discount is None:
            return "invalid_number", None
        if get("shopkeeper_id") not in self.shopkeepers:
            return "seller_not_found", None
        if not blank(get("direct_quantity")):
            quantity = lead_int(get("direct_quantity"))
        else:
            each = obj(get("quantities")) if not blank(get("quantities")) else None
            quantity = 1 if each is None else sum(lead_int(text(each.get(s))) or 0 for s in sizes)
        key = self.next_id("products", "P", 1111)
        self.products[key] = {
            "p_id": key, "pname": get("pname"), "description": get("description") or "", "category": get("category"),
            "size": ", ".join(sizes) or "One Size", "quantity": max(quantity or 1, 1), "price": money(get("price")),
            "discount": discount, "image": "default.jpg" if blank(get("file_name")) else key + extension(get("file_name")),
            "shopkeeper_id": get("shopkeeper_id"), "created_at": r["ts"]}
        return "created", key

    def stock(self, product):
        return self.products[product]["quantity"] or 0

    def put(self, who, product, quantity, r):
        line = self.line(who, product)
        if line:
            line["quantity"] = quantity
        else:
            key = max(self.cart, default=0) + 1
            self.cart[key] = {"cart_id": key, "customer_id": who, "product_id": product, "quantity": quantity,
                              "added_at": r["ts"]}

    def add(self, b, body, r):
        product, raw, who = b.get("product_id"), b.get("quantity"), r["actor_id"]
        q, line = as_int(raw), self.line(who, product)
        if blank(product) or blank(raw) or q == 0:
            return "missing_field", None
        if q is None or q < 1:
            return "invalid_quantity", None
        if product not in self.products:
            return "product_not_found", None
        if q > self.stock(product):
            return "insufficient_stock", None
        total = q + ((line["quantity"] or 0) if line else 0)
        if total > self.stock(product):
            return "exceeds_stock", None
        self.put(who, product, total, r)
        return ("updated" if line else "added"), None

    def set(self, b, body, r):
        product, q, line = b.get("product_id"), as_int(b.get("quantity")), self.line(r["actor_id"], b.get("product_id"))
        if blank(product) or "quantity" not in body:
            return "missing_field", None
        if q is None or q < 0:
            return "invalid_quantity", None
        if q == 0:
            self.drop("cart", lambda c: c is line)
            return "removed", None
        if product not in self.products:
            return "product_not_found", None
        if q > self.stock(product):
            return "insufficient_stock", None
        if not line:
            return "not_in_cart", None
        line["quantity"] = q
        return "updated", None

    def sync(self, item, r):
        product, q = text(item.get("product_id")), as_int(text(item.get("quantity")))
        if blank(product) or not q or product not in self.products or min(q, self.stock(product)) <= 0:
            return
        line = self.line(r["actor_id"], product)
        self.put(r["actor_id"], product, min(q + ((line["quantity"] or 0) if line else 0), self.stock(product)), r)

    def checkout(self, b, body, r):
        who = r["actor_id"]
        lines = [c for c in self.cart.values() if c["customer_id"] == who and c["product_id"] in self.products]
        if blank(b.get("shipping_address")):
            return "missing_address", None
        if not lines:
            return "empty_cart", None
        if any((c["quantity"] or 0) > self.stock(c["product_id"]) for c in lines):
            return "insufficient_stock", None
        key, total = self.next_id("order_headers", "ORD", 10001), Decimal(0)
        for c in sorted(lines, key=lambda c: c["product_id"]):
            product, q = self.products[c["product_id"]], c["quantity"] or 0
            net = product["price"] * (100 - (product["discount"] or 0)) / 100
            total += net * q
            line = {"order_id": key, "product_id": c["product_id"], "quantity": q, "unit_price": cents(net),
                    "subtotal": cents(net * q)}
            self.append("order_items", **line)
            self.append("shopkeeper_orders", **line, shopkeeper_id=product["shopkeeper_id"], customer_id=who,
                        status="pending", created_at=r["ts"])
            product["quantity"] = self.stock(c["product_id"]) - q
        self.order_headers[key] = {
            "order_id": key, "customer_id": who, "total_amount": cents(total), "status": "pending",
            "payment_status": "pending", "shipping_address": b["shipping_address"], "created_at": r["ts"]}
        self.drop("cart", lambda c: c["customer_id"] == who)
        self.log(r, key, None, "pending", "Order placed", "system")
        return "placed", key

    def log(self, r, order, seller, status, note, by):
        self.append("order_status_history", order_id=order, shopkeeper_id=seller, status=status, note=note,
                    updated_by=by, created_at=r["ts"])

    def status(self, b, r):
        order, status, note = r["path_id"], b.get("status"), b.get("note")
        if r["route"].startswith("PUT /api/shopkeeper"):
            lines = [l for l in self.shopkeeper_orders.values()
                     if (l["shopkeeper_id"], l["order_id"]) == (r["actor_id"], order)]
            if status not in ("processing", "shipped", "cancelled"):
                return "invalid_status", None
            if not lines:
                return "not_found", None
            self.log(r, order, r["actor_id"], status, note if not blank(note) else "Updated by shopkeeper", "shopkeeper")
        elif r["route"].endswith("/payment"):
            if b.get("payment_status") not in ("pending", "paid", "failed"):
                return "invalid_status", None
            if order not in self.order_headers:
                return "not_found", None
            self.order_headers[order]["payment_status"] = b["payment_status"]
            return "updated", None
        else:
            lines = [l for l in self.shopkeeper_orders.values() if l["order_id"] == order]
            if status not in STATUSES:
                return "invalid_status", None
            if order not in self.order_headers:
                return "not_found", None
            self.order_headers[order]["status"] = status
            self.log(r, order, None, status, note if not blank(note) else f"Status updated to {status} by admin", "admin")
        for line in lines:
            line["status"] = status
        return "updated", None

    def patch(self, b, body, r):
        new = {k: b[k] for k in ("pname", "category", "price") if not blank(b.get(k))}
        new |= {k: b[k] for k in ("description", "discount", "quantity", "size") if k in b}
        if not blank(b.get("file_name")):
            new["image"] = r["path_id"] + extension(b["file_name"])
        if not new:
            return "no_fields", None
        for field, read in (("price", money), ("discount", lambda v: money(v, 3)), ("quantity", whole)):
            if field in new:
                new[field] = read(new[field])
                if new[field] is None:
                    return "invalid_number", None
        if r["path_id"] not in self.products:
            return "not_found", None
        self.products[r["path_id"]].update(new)
        return "updated", None

    def delete(self, route, target):
        if route == "DELETE /api/admin/products/:id":
            if any(i["product_id"] == target for i in self.order_items.values()):
                return "has_orders"
            if self.products.pop(target, None) is None:
                return "not_found"
            self.drop("cart", lambda c: c["product_id"] == target)
        elif route == "DELETE /api/admin/customers/:id":
            if any(h["customer_id"] == target for h in self.order_headers.values()):
                return "has_orders"
            if self.customers.pop(target, None) is None:
                return "not_found"
            self.drop("cart", lambda c: c["customer_id"] == target)
        else:
            if self.shopkeepers.pop(target, None) is None:
                return "not_found"
            gone = {p for p, row in self.products.items() if row["shopkeeper_id"] == target}
            self.drop("products", lambda p: p["p_id"] in gone)
            self.drop("cart", lambda c: c["product_id"] in gone)
            self.drop("order_items", lambda i: i["product_id"] in gone)
            self.drop("shopkeeper_orders", lambda l: l["shopkeeper_id"] == target)
            for event in self.order_status_history.values():
                if event["shopkeeper_id"] == target:
                    event["shopkeeper_id"] = None
        return "deleted"
