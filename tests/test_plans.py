"""Plan shape: no Python UDF on read paths, filters and column pruning reach
the Parquet scans, and roll-ups aggregate map-side before they shuffle."""

import pytest

from reviewlake.plans import catalog_jobs, read_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    catalog_jobs.run_product_catalog, catalog_jobs.run_user_activity,
    catalog_jobs.run_search_products, read_jobs.run_product_detail, read_jobs.run_user_detail,
    read_jobs.run_login_batch, read_jobs.run_check_foreign_key,
])
def test_no_python_udf(spark, small_tables, job):
    text = plan(job(spark, small_tables))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_product_filter_reaches_both_scans(spark, small_tables):
    text = plan(catalog_jobs.run_product_with_rating(spark, small_tables, 1))
    assert "EqualTo(product_id,1)" in text
    assert "EqualTo(reviews_product_id,1)" in text


def test_catalog_reads_only_needed_review_columns(spark, small_tables):
    text = plan(catalog_jobs.run_product_catalog(spark, small_tables))
    assert "ReadSchema: struct<review_id:bigint,reviews_product_id:bigint,rating:int>" in text


def test_rollup_is_partial_before_shuffle(spark, small_tables):
    text = plan(catalog_jobs.run_product_rating_stats(spark, small_tables))
    assert "partial_count" in text or "partial_sum" in text


def test_sequential_patch_scan_stays_in_the_jvm(spark, small_tables):
    from reviewlake.operators.changes import patch_users_guarded_sequential
    from reviewlake.sources.tables import load_table
    change = patch_users_guarded_sequential(load_table(spark, small_tables, "users"),
                                            load_table(spark, small_tables, "profile_patches"))
    text = plan(change.returning)
    assert "Python" not in text and "Pandas" not in text
