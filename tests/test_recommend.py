"""Recommended products: complete lists, nothing reviewed before, as good as plain lists."""

import json
import os
from collections import defaultdict
from reviewlake.plans import insight_jobs
from tests.conftest import data_root


def lists_of(rows):
    lists = defaultdict(dict)
    for r in rows:
        assert r.position not in lists[r.user_id]
        lists[r.user_id][r.position] = r.product_id
    return {user: [places[i + 1] for i in range(len(places))] for user, places in lists.items()}


def test_every_reviewer_gets_ten_new_products_and_the_last_ones_are_found(spark, out_dir):
    tables = os.path.join(data_root(), "sf0.01")
    products = {r.product_id for r in spark.read.parquet(f"{tables}/products.parquet").collect()}
    reviews = {r.review_id: r for r in spark.read.parquet(f"{tables}/reviews.parquet").collect()}
    by_user, counts = defaultdict(list), defaultdict(int)
    for r in reviews.values():
        by_user[r.user_id].append(r)
    hidden = {}
    for user, own in by_user.items():
        last = max(own, key=lambda r: r.review_id)
        if last.reviews_product_id in products and len(own) > 1 and sum(r.reviews_product_id == last.reviews_product_id for r in own) == 1:
            hidden[user] = last
    rest = spark.createDataFrame([r for r in reviews.values() if hidden.get(r.user_id) != r],
                                 spark.read.parquet(f"{tables}/reviews.parquet").schema)
    rest.write.parquet(f"{out_dir}/tables/reviews.parquet")
    spark.read.parquet(f"{tables}/products.parquet").write.parquet(f"{out_dir}/tables/products.parquet")
    got = lists_of(insight_jobs.run_recommend_products(spark, f"{out_dir}/tables", f"{out_dir}/run").collect())

    seen = {user: {r.reviews_product_id for r in own if hidden.get(user) != r} for user, own in by_user.items()}
    for own in by_user.values():
        for r in own:
            counts[r.reviews_product_id] += hidden.get(r.user_id) != r
    assert got.keys() == by_user.keys()
    for user, chosen in got.items():
        assert len(set(chosen)) == min(10, len(products - seen[user])) and set(chosen) <= products - seen[user]
    by_count = sorted(products, key=lambda p: (-counts[p], p))
    plain = sum(r.reviews_product_id in [p for p in by_count[:len(seen[u]) + 10] if p not in seen[u]][:10] for u, r in hidden.items())
    assert sum(r.reviews_product_id in got[u] for u, r in hidden.items()) >= 0.9 * plain > 0
    report = [json.loads(line) for name in os.listdir(f"{out_dir}/run/report") if name.endswith(".json")
              for line in open(f"{out_dir}/run/report/{name}")]
    assert report[0]["found"] >= report[0]["found_by_plain_lists"] > 0


def test_small_catalog_and_reviewers_of_nearly_everything(spark, out_dir):
    stamp = "timestamp'2024-01-01'"
    spark.range(1, 701).selectExpr("id as product_id", "'o' as user_id", "'n' as product_name", "'d' as product_description",
                                   "'' as product_image", f"{stamp} as created_at").write.parquet(f"{out_dir}/products.parquet")
    # One reviewer knows the 600 most reviewed products, one all but four, one only an unlisted one.
    spark.sql(f"""select id as review_id, case when id < 600 then 'a' when id < 1296 then 'b' else 'c' end as user_id,
                  case when id < 600 then id + 1 when id < 1296 then id - 599 else 9999 end as reviews_product_id,
                  'm' as review_message, cast(5 as int) as rating, {stamp} as created_at from range(1297)""").write.parquet(f"{out_dir}/reviews.parquet")
    got = lists_of(insight_jobs.run_recommend_products(spark, out_dir, f"{out_dir}/run").collect())
    assert got["a"] == list(range(601, 611))
    assert got["b"] == [697, 698, 699, 700]
    assert len(set(got["c"])) == 10
