"""A plain serial loop of the placement rules: requests one at a time in request_id
order, stock updated after each. The Spark jobs must give the same answers."""

from __future__ import annotations

from decimal import Decimal

LIMIT = Decimal("99999999.99")


def validate(request, customers, products, partial):
    rid, cust, pids, qs = request
    if cust is None or cust not in customers:
        return ("unknown_customer", None, None), None
    if not pids:
        return ("empty_order", None, None), None
    lines = []
    for i, p in enumerate(pids):
        q = qs[i] if qs is not None and i < len(qs) else None
        if q is None:
            return ("missing_quantity", i + 1, p), None
        if p is None or p not in products or products[p][0] is None or products[p][1] is None:
            return ("unknown_product", i + 1, p), None
        if q < 0:
            return ("negative_quantity", i + 1, p), None
        lines.append((i + 1, p, q))
    amounts = [products[p][0] * q for _, p, q in lines if not partial or q <= products[p][1]]
    if any(abs(a) > LIMIT for a in amounts) or abs(sum(amounts, Decimal(0))) > LIMIT:
        return ("amount_overflow", None, None), None
    return None, lines


def complete(requests, customers, products):
    """-> {request_id: (status, total)}, {request_id: (reason, line_no, product_id)}, stock"""
    stock = {p: v[1] for p, v in products.items()}
    out, why = {}, {}
    for r in sorted(requests, key=lambda r: r[0]):
        reason, lines = validate(r, customers, products, False)
        if reason:
            out[r[0]], why[r[0]] = ("rejected", None), reason
            continue
        left, short = dict(stock), None
        for ln, p, q in lines:
            if q > left[p]:
                short = ("out_of_stock", ln, p)
                break
            left[p] -= q
        if short:
            out[r[0]], why[r[0]] = ("rejected", None), short
            continue
        stock = left
        out[r[0]] = ("placed", sum((products[p][0] * q for _, p, q in lines), Decimal(0)))
    return out, why, stock


def partial(requests, customers, products):
    """-> {request_id: (status, total, filled, skipped)}, notices, stock"""
    stock = {p: v[1] for p, v in products.items()}
    out, notices = {}, []
    for r in sorted(requests, key=lambda r: r[0]):
        reason, lines = validate(r, customers, products, True)
        if reason:
            out[r[0]] = ("rejected", None, 0, 0)
            notices.append((r[0], None, None, reason[0]))
            continue
        filled = skipped = 0
        total = Decimal(0)
        for ln, p, q in lines:
            if q <= stock[p]:
                stock[p] -= q
                filled += 1
                total += products[p][0] * q
            else:
                skipped += 1
                notices.append((r[0], ln, p, "out_of_stock"))
        if filled == 0:
            out[r[0]] = ("rejected", None, 0, skipped)
            notices.append((r[0], None, None, "no_line_filled"))
        else:
            out[r[0]] = ("placed" if skipped == 0 else "partial", total, filled, skipped)
    return out, notices, stock


def day_by_day(requests, removals, customers, products, orders, lines):
    """The days one after another, each on the store that the day before left.

    requests: (id, customer, products, quantities, submitted_at); removals: (entity, id, requested_at);
    orders: {(id, customer)}; lines: {(id, order, product)}.
    -> [(day, requests, placed, revenue, last order id, rows removed)], and what is left of the store"""
    customers, products, orders, lines = set(customers), dict(products), set(orders), set(lines)
    last_order, last_line = max(o for o, _ in orders), max(n for n, _, _ in lines)
    waiting, report = list(removals), []
    for day in sorted({r[4].date() for r in requests}):
        todays = sorted((r[:4] for r in requests if r[4].date() == day), key=lambda r: r[0])
        found, _, stock = complete(todays, customers, products)
        products = {p: (price, stock[p]) for p, (price, _) in products.items()}
        totals = []
        for number, customer, wanted, _ in todays:
            if found[number][0] == "placed":
                last_order += 1
                orders.add((last_order, customer))
                totals.append(found[number][1])
                for product in wanted:
                    last_line += 1
                    lines.add((last_line, last_order, product))
        due = [r for r in waiting if r[2].date() <= day]
        waiting = [r for r in waiting if r[2].date() > day]
        ids = {e: {i for entity, i, _ in due if entity == e and i is not None} for e in ("customer", "order", "product")}
        gone_orders = {(o, c) for o, c in orders if c in ids["customer"] or o in ids["order"]}
        without = {o for o, _ in gone_orders} | ids["order"]
        gone_lines = {x for x in lines if x[1] in without or x[2] in ids["product"]}
        removed = (len(customers & ids["customer"]) + len(products.keys() & ids["product"])
                   + len({o for o, _ in gone_orders}) + len({n for n, _, _ in gone_lines}))
        customers -= ids["customer"]
        products = {p: v for p, v in products.items() if p not in ids["product"]}
        orders -= gone_orders
        lines -= gone_lines
        report.append((day, len(todays), len(totals), sum(totals) if totals else None, last_order, removed))
    return report, (customers, products, orders, lines)
