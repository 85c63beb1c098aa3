"""The chunked sequential guarded update equals a plain one-at-a-time fold."""

import os

import pytest

from reviewlake.operators.changes import patch_users_guarded_sequential
from reviewlake.schemas import PATCH_FIELDS
from reviewlake.sources.tables import load_table
from tests.conftest import data_root

UUID_CHARS = set("0123456789abcdefABCDEF")


def valid_uuid(text):
    if text is None or len(text) != 36:
        return None
    parts = text.split("-")
    if [len(p) for p in parts] != [8, 4, 4, 4, 12] or not all(set(p) <= UUID_CHARS for p in parts):
        return None
    return text.lower()


def brute_force(users, patches):
    state = {u.user_id: {f: u[f] for f in PATCH_FIELDS} for u in users}
    changed = set()
    for p in sorted(patches, key=lambda r: r.seq):
        uid = valid_uuid(p.user_id)
        if uid not in state:
            continue
        current = state[uid]
        fire = any((p[f] is None and current[f] is not None)
                   or (p[f] == "" and current[f] != "") for f in PATCH_FIELDS)
        if fire:
            changed.add(uid)
            for f in PATCH_FIELDS:
                if p[f] is not None:
                    current[f] = p[f]
    return {u: tuple(state[u][f] for f in PATCH_FIELDS) for u in changed}


@pytest.mark.parametrize("chunk_rows", [2, 1024])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chunked_scan_matches_fold(spark, folder, chunk_rows):
    tables = os.path.join(data_root(), folder)
    users = load_table(spark, tables, "users")
    patches = load_table(spark, tables, "profile_patches")
    want = brute_force(users.collect(), patches.collect())
    got = {r.user_id: tuple(r[f] for f in PATCH_FIELDS) for r in
           patch_users_guarded_sequential(users, patches, chunk_rows=chunk_rows)
           .returning.collect()}
    assert got == want
