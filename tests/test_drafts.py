import pytest

from draftwise.plans import drafts
from tests.helpers import assert_same

CASES = [
    ("draft_validation", drafts.draft_validation, drafts.DRAFT_VALIDATION_SQL),
    ("open_role", drafts.open_role, drafts.OPEN_ROLE_SQL),
    ("draft_candidates", drafts.draft_candidates, drafts.DRAFT_CANDIDATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_open_role_handwritten(spark):
    from draftwise.operators.drafts import open_role

    rows = [
        (1, [1, 2, 3, 4, 0, 6, 7, 8, 9, 10]),
        (2, [0, 2, 0, 4, 5, 6, 7, 8, 9, 10]),
        (3, [1, 2, 3, 4, 5, 0, 7, 8, 9, 10]),
        (4, [None, 0, 3]),
        (5, [1, 2]),
        (6, None),
    ]
    df = spark.createDataFrame(rows, "request_id long, lineup array<int>")
    got = dict(open_role(df).collect())
    assert got == {1: "sup", 2: "top", 3: "", 4: "jug", 5: ""}
