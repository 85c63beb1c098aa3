"""The replay equals applying every request one at a time in seq order."""

import datetime as dt
import hashlib
import os
import re

import pytest

from reviewlake.operators.changes import run_clock
from reviewlake.operators.replay import replay_request_logs
from reviewlake.schemas import PATCH_FIELDS, REQUEST_LOGS
from reviewlake.sources.tables import load_table
from tests.conftest import data_root

EMAIL = re.compile(r"\w+(?:[.-]\w+)*@\w+(?:[.-]\w+)*\.\w{2,3}", re.ASCII)
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
INTEGER = re.compile(r"[+-]?[0-9]+")
RUN_TIME = dt.datetime(2025, 2, 1)


def blank(v):
    return v is None or v == ""


def valid_email(e):
    return e is not None and len(e) <= 255 and EMAIL.fullmatch(e) is not None


def parse_long(t, low=-(2 ** 63), high=2 ** 63 - 1):
    if t is None or not INTEGER.fullmatch(t.strip(" ")):
        return None
    v = int(t.strip(" "))
    return v if low <= v <= high else None


def parse_rating(t):
    v = parse_long(t, -(2 ** 31), 2 ** 31 - 1)
    return v if v is not None and 1 <= v <= 5 else None


def parse_uuid(t):
    return t.lower() if t is not None and UUID.fullmatch(t) else None


def too_long(v, n):
    return v is not None and len(v.rstrip(" ")) > n


def account_id(seq):
    h = hashlib.sha256(f"salt:{seq}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-4{h[13:16]}-{'89ab'[int(h[16], 16) % 4]}{h[17:20]}-{h[20:32]}"


def simulate(users, products, reviews, requests, phw, rhw):
    users = {u["user_id"]: dict(u) for u in users}
    products = {p["product_id"]: dict(p) for p in products}
    stored = {}
    for r in reviews:
        stored.setdefault(r["review_id"], dict(r))
    reviews = stored
    status = {}
    for name, r in sorted(requests, key=lambda x: x[1]["seq"]):
        seq = r["seq"]
        if name == "signup_requests":
            if any(blank(r[f]) for f in ("email", "first_name", "last_name", "password")):
                s = "Missing Credentials"
            elif not valid_email(r["email"]):
                s = "Invalid Email"
            elif any(u["email"] == r["email"] for u in users.values()):
                s = "User already exist!"
            elif any(too_long(r[f], 255) for f in ("first_name", "last_name", "email", "password")):
                s = "Value Too Long"
            else:
                s = "accepted"
                uid = account_id(seq)
                users[uid] = {"user_id": uid, **{f: r[f][:255] for f in
                              ("first_name", "last_name", "email", "password")},
                              "cover_photo": r["cover_photo"], "display_picture": r["display_picture"],
                              "bio_description": None}
        elif name == "login_requests":
            if blank(r["email"]) or blank(r["password"]):
                s = "Missing Credentials"
            elif not valid_email(r["email"]):
                s = "Invalid Email"
            elif not any(u["email"] == r["email"] for u in users.values()):
                s = "User Doesn't exists!"
            else:
                s = "matched"
        elif name == "profile_patches":
            if r["actor_id"] is None or r["actor_id"] != r["user_id"]:
                s = "authorization denied"
            elif any(too_long(r[f], 255) for f in PATCH_FIELDS):
                s = "Value Too Long"
            elif r["user_id"] not in users:
                s = "unknown user"
            else:
                s = "accepted"
                for f in PATCH_FIELDS:
                    if r[f] is not None:
                        users[r["user_id"]][f] = r[f]
        elif name == "product_requests":
            uid, image = parse_uuid(r["user_id"]), r["product_image"] or ""
            if uid is None:
                s = "invalid user id"
            elif uid not in users:
                s = "unknown user"
            elif r["product_name"] is None:
                s = "missing product name"
            elif too_long(r["product_name"], 150):
                s = "Value Too Long"
            elif r["product_description"] is None:
                s = "missing product description"
            elif too_long(image, 250):
                s = "Value Too Long"
            else:
                s = "accepted"
                pid = phw + seq
                products[pid] = {"product_id": pid, "user_id": uid,
                                 "product_name": r["product_name"][:150],
                                 "product_description": r["product_description"],
                                 "product_image": image[:250], "created_at": RUN_TIME}
        elif name == "review_requests":
            pid, uid, rating = (parse_long(r["reviews_product_id"]), parse_uuid(r["user_id"]),
                                parse_rating(r["rating"]))
            if pid is None:
                s = "invalid product id"
            elif pid not in products:
                s = "unknown product"
            elif uid is None:
                s = "invalid user id"
            elif uid not in users:
                s = "unknown user"
            elif rating is None:
                s = "invalid rating"
            else:
                s = "accepted"
                rid = rhw + seq
                reviews[rid] = {"review_id": rid, "user_id": uid, "reviews_product_id": pid,
                                "review_message": r["review_message"], "rating": rating,
                                "created_at": RUN_TIME}
        elif name == "review_updates":
            rid, rating = parse_long(r["review_id"]), parse_rating(r["rating"])
            if rid is None:
                s = "invalid review id"
            elif rating is None:
                s = "invalid rating"
            elif rid not in reviews:
                s = "not_found"
            else:
                s = "accepted"
                reviews[rid].update(review_message=r["review_message"], rating=rating)
        elif name == "product_updates":
            pid = parse_long(r["product_id"])
            if pid is None:
                s = "invalid product id"
            elif r["product_name"] is None:
                s = "missing product name"
            elif r["product_description"] is None:
                s = "missing product description"
            elif too_long(r["product_name"], 150):
                s = "Value Too Long"
            elif pid not in products:
                s = "not_found"
            else:
                s = "accepted"
                products[pid].update(product_name=r["product_name"][:150],
                                     product_description=r["product_description"])
        elif name == "review_deletes":
            rid = parse_long(r["review_id"])
            if rid is None:
                s = "invalid review_id"
            elif rid not in reviews:
                s = "not_found"
            else:
                s = "accepted"
                del reviews[rid]
        else:
            pid = parse_long(r["product_id"])
            if pid is None:
                s = "invalid_id"
            elif pid not in products:
                s = "not_found"
            elif any(v["reviews_product_id"] == pid for v in reviews.values()):
                s = "has_reviews"
            else:
                s = "deleted"
                del products[pid]
        status[seq] = s
    return users, products, reviews, status


def rows(items, cols):
    return sorted(tuple(str(d[c]) for c in cols) for d in items)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_one_at_a_time(spark, folder):
    tables = os.path.join(data_root(), folder)
    u, p, r = (load_table(spark, tables, n) for n in ("users", "products", "reviews"))
    logs = {n: load_table(spark, tables, n) for n in REQUEST_LOGS}
    phw = p.agg({"product_id": "max"}).first()[0]
    rhw = r.agg({"review_id": "max"}).first()[0]
    result = replay_request_logs(u, p, r, logs, phw, rhw, "salt", run_clock(RUN_TIME))
    requests = [(n, row.asDict()) for n, df in logs.items() for row in df.collect()]
    users, products, reviews, status = simulate(
        [x.asDict() for x in u.collect()], [x.asDict() for x in p.collect()],
        [x.asDict() for x in r.collect()], requests, phw, rhw)
    got = {x.seq: x.status for x in result.outcome.collect()}
    assert got == status
    assert rows([x.asDict() for x in result.users.collect()], u.columns) == rows(users.values(), u.columns)
    assert rows([x.asDict() for x in result.products.collect()], p.columns) == \
        rows(products.values(), p.columns)
    assert sorted(set(rows([x.asDict() for x in result.reviews.collect()], r.columns))) == \
        rows(reviews.values(), r.columns)
