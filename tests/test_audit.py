"""The fused integrity report agrees with the row-level checks' SQL."""

import os

import pytest

from reviewlake.operators.quality import applicable_checks
from reviewlake.operators.reference import reference_sql
from reviewlake.plans import read_jobs
from tests.compare import duck_connect
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_integrity_report_matches_checks(spark, folder, out_dir):
    tables = os.path.join(data_root(), folder)
    got = {(r.table_name, r.check_name): r.violations
           for r in read_jobs.run_integrity_audit(spark, tables, os.path.join(out_dir, "report")).collect()}
    assert set(got) == set(applicable_checks())
    con = duck_connect(tables)

    def distinct_rows(sql, table):
        return con.execute(f"SELECT count(DISTINCT row_id) FROM ({sql}) x "
                           f"WHERE table_name = '{table}'").fetchone()[0]
    for table in ("users", "products", "reviews"):
        assert got[(table, "not_null")] == distinct_rows(reference_sql("check_not_null"), table)
        key_rows = con.execute(f"SELECT count(*) FROM ({reference_sql('check_primary_key')}) x "
                               f"WHERE table_name = '{table}'").fetchone()[0]
        assert got[(table, "primary_key")] == key_rows
    for table in ("users", "products"):
        assert got[(table, "max_length")] == distinct_rows(reference_sql("check_max_length"), table)
    for table in ("products", "reviews"):
        assert got[(table, "foreign_key")] == distinct_rows(reference_sql("check_foreign_key"), table)
    rr = con.execute(f"SELECT count(DISTINCT review_id) FROM ({reference_sql('check_rating_range')})")
    assert got[("reviews", "rating_range")] == rr.fetchone()[0]
