"""Schema-checked reads and JSON documents."""

import json
import os

import pytest
from pyspark.sql import functions as F

from reviewlake.operators.documents import owner_product_documents
from reviewlake.plans import read_jobs
from reviewlake.schemas import PRODUCTS
from reviewlake.sources.jdbc import uuid_range_predicates
from reviewlake.sources.tables import SchemaMismatch, load_table


def _copy_with(spark, small_tables, target, change):
    os.makedirs(target, exist_ok=True)
    reviews = spark.read.parquet(f"{small_tables}/reviews.parquet")
    change(reviews).write.parquet(f"{target}/reviews.parquet")


def test_missing_column_is_refused(spark, small_tables, out_dir):
    _copy_with(spark, small_tables, out_dir, lambda df: df.drop("rating"))
    with pytest.raises(SchemaMismatch, match="missing column rating"):
        load_table(spark, out_dir, "reviews")


def test_wrong_type_is_refused(spark, small_tables, out_dir):
    _copy_with(spark, small_tables, out_dir, lambda df: df.withColumn("rating", F.col("rating").cast("string")))
    with pytest.raises(SchemaMismatch, match="column rating is string"):
        load_table(spark, out_dir, "reviews")


def test_extra_columns_are_not_returned(spark, small_tables, out_dir):
    _copy_with(spark, small_tables, out_dir, lambda df: df.withColumn("extra", F.lit(1)))
    assert "extra" not in load_table(spark, out_dir, "reviews").columns


def test_status_document_holds_every_row_once(spark, small_tables, out_dir):
    listing = read_jobs.run_users_listing_export(spark, small_tables, out_dir)
    folder = os.path.join(out_dir, "document")
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    text = "".join(open(os.path.join(folder, p)).read() for p in parts)
    doc = json.loads(text)
    assert doc["status"] == "success" and doc["results"] == listing.count()
    ids = [u["user_id"] for u in doc["data"]["users"]]
    assert ids == sorted(ids) and len(set(ids)) == len(ids) == doc["results"]
    assert all("password" not in u and "bio_description" in u for u in doc["data"]["users"])


def test_owner_documents_keep_nulls_and_microseconds(spark, out_dir):
    import datetime as dt
    products = spark.createDataFrame([
        (1, "o1", "A", None, "", dt.datetime(2024, 1, 1, 0, 0, 0, 123456)),
        (2, "o1", "B", "d", None, dt.datetime(2024, 1, 2)),
        (3, None, "C", "d", "", dt.datetime(2024, 1, 3))], PRODUCTS)
    docs = owner_product_documents(products)
    from reviewlake.sources.documents import write_json_lines
    write_json_lines(docs, os.path.join(out_dir, "docs"))
    back = spark.read.schema(docs.schema).json(os.path.join(out_dir, "docs")).collect()
    assert len(back) == 1 and back[0].results == 2
    rows = back[0].data.products
    assert [r.product_id for r in rows] == [1, 2]
    assert rows[0].created_at.microsecond == 123456 and rows[0].product_description is None
    raw = open([os.path.join(out_dir, "docs", p) for p in os.listdir(os.path.join(out_dir, "docs"))
                if p.startswith("part-") and os.path.getsize(os.path.join(out_dir, "docs", p))][0]).read()
    assert '"product_description":null' in raw


def test_uuid_range_predicates_cover_all_text_once():
    import duckdb
    for kind in ("VARCHAR", "UUID"):
        con = duckdb.connect()
        con.execute(f"CREATE TABLE t AS SELECT CAST(uuid() AS {kind}) AS user_id FROM range(2000) UNION ALL SELECT NULL")
        for splits in (1, 2, 16, 700):
            clauses = uuid_range_predicates("user_id", splits)
            counts = [con.execute(f"SELECT count(*) FROM t WHERE {c}").fetchone()[0] for c in clauses]
            assert len(clauses) == splits and sum(counts) == 2001


def test_status_document_on_odd_rows(spark, out_dir):
    from tests.conftest import data_root
    tables = os.path.join(data_root(), "odd")
    listing = read_jobs.run_users_listing_export(spark, tables, out_dir)
    folder = os.path.join(out_dir, "document")
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    doc = json.loads("".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in parts))
    stored = {r.user_id: r for r in listing.collect()}
    assert doc["results"] == len(stored) == len(doc["data"]["users"])
    for u in doc["data"]["users"]:
        row = stored[u["user_id"]]
        assert all(u[c] == row[c] for c in u)
