"""Accounts looked up by id and by email. The accounts are made up for the test."""

from reviewlake.operators.lookups import user_by_id, users_by_email
from reviewlake.schemas import PUBLIC_USER_COLUMNS

FIRST, SECOND = "0a1b2c3d-0000-4000-8000-00000000000a", "0a1b2c3d-0000-4000-8000-00000000000b"


def accounts(spark):
    rows = [(FIRST, "ann@x.org"), (SECOND, "ann@x.org"), ("0a1b2c3d-0000-4000-8000-00000000000c", "Ann@x.org")]
    return spark.createDataFrame([(i, "Ann", "Lee", e, "hash", None, "", None) for i, e in rows],
                                 "user_id string, first_name string, last_name string, email string, password string, "
                                 "cover_photo string, display_picture string, bio_description string")


def test_ids_match_in_any_case_and_invalid_ones_find_nothing(spark):
    users = accounts(spark)
    for wanted in (FIRST, FIRST.upper()):
        found = user_by_id(users, wanted)
        assert found.columns == PUBLIC_USER_COLUMNS and [r.user_id for r in found.collect()] == [FIRST]
    for wanted in ("", "x", f" {FIRST}", FIRST.replace("-", ""), FIRST[:-1] + "f"):
        assert user_by_id(users, wanted).count() == 0


def test_a_shared_email_finds_all_its_accounts_and_no_other_case(spark):
    users = accounts(spark)
    assert {r.user_id for r in users_by_email(users, "ann@x.org").collect()} == {FIRST, SECOND}
    assert users_by_email(users, "Ann@x.org").count() == 1 and users_by_email(users, "ANN@x.org").count() == 0
