import random
from itertools import groupby

import pytest

from strongroom.functions.times import OPEN_END
from strongroom.operators.versions import close_versions
from strongroom.plans.model import SAT_USER_PROFILE
from tests.builders import at, to_multiset, make_df, md5


def test_close_versions_sorts_null_timestamps_first_and_is_idempotent(spark):
    rows = [
        ("u", diff, None, None, valid_from, None, None)
        for diff, valid_from in (("b", None), ("a", None), ("c", at(1)))
    ]
    closed_df = close_versions(
        make_df(spark, SAT_USER_PROFILE.layout.schema, rows), "user_hk", ["hash_diff"]
    )
    assert to_multiset(closed_df, "hash_diff", "valid_to", "is_active") == to_multiset(
        [("a", None, False), ("b", at(1), False), ("c", OPEN_END, True)]
    )
    assert to_multiset(
        close_versions(closed_df, "user_hk", ["hash_diff"])
    ) == to_multiset(closed_df)
