"""Hand-written edge cases: tiny tables built in the test, including odd rows."""

import json

import pytest
from pyspark.sql import functions as F

from draftwise.functions.slots import SLOT_COLUMNS
from draftwise.operators import drafts as dr
from draftwise.operators import ingest as ing
from draftwise.operators import search as gs
from draftwise.operators import stats
from draftwise.operators.catalog import TraitLookup, load_catalog

MATCH_SCHEMA = "game_id bigint, " + ", ".join(f"{c} int" for c in SLOT_COLUMNS)
CHAMPION_SCHEMA = "champion_id int, name string, p string, q string, w string, e string, r string"


def _champions(spark, ids, same_traits=False):
    rows = []
    for i in ids:
        bits = format(i * 2654435761 % (1 << 50), "050b") if not same_traits else "01" * 25
        rows.append((i, f"Champion, {i}", bits[0:10], bits[10:20], bits[20:30], bits[30:40], bits[40:50]))
    return spark.createDataFrame(rows, CHAMPION_SCHEMA)


def test_stats_on_empty_input(spark):
    empty = spark.createDataFrame([], MATCH_SCHEMA)
    champs = _champions(spark, range(1, 11))
    assert stats.champion_stats(empty, champs).count() == 0
    totals = stats.match_totals(empty).collect()[0]
    assert (totals["n_matches"], totals["n_picks"], totals["n_null_picks"]) == (0, 0, 0)
    assert stats.role_pools(empty).count() == 0


def test_only_winning_champion_and_null_slots(spark):
    rows = [
        (1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10),
        (2, 1, 2, 3, 4, None, 6, 7, 8, 9, 11),  # a null slot still counts as a pick in the denominator
        (3, 12, 13, 14, 15, 16, 1, 2, 3, 4, 5),
    ]
    matches = spark.createDataFrame(rows, MATCH_SCHEMA)
    champs = _champions(spark, range(1, 17))
    both = {r["champion_id"]: r for r in stats.champion_stats(matches, champs).collect()}
    one_sided = {r["champion_id"]: r for r in stats.champion_stats(matches, champs, both_outcomes=False).collect()}
    assert 6 not in both and one_sided[6]["rate_win"] == 0.0  # 6 only lost
    assert 12 not in both and one_sided[12]["rate_win"] == 1.0  # 12 only won
    assert both[1]["count_win"] == 2 and both[1]["count_fail"] == 1
    assert abs(both[1]["rate_pick"] - 3 / 30) < 1e-12
    ranks = sorted(r["rank"] for r in one_sided.values())
    assert ranks == list(range(1, len(one_sided) + 1))


def _match_body(game_id, champions, lanes=None, identities=True):
    lanes = lanes or [("TOP", "SOLO"), ("JUNGLE", "NONE"), ("MIDDLE", "SOLO"), ("BOTTOM", "DUO_CARRY"), ("BOTTOM", "DUO_SUPPORT")] * 2
    parts = [
        {"participantId": i + 1, "teamId": 100 if i < 5 else 200, "championId": c,
         "timeline": {"lane": lanes[i][0], "role": lanes[i][1]}, "extra": [1, 2]}
        for i, c in enumerate(champions)
    ]
    body = {"gameId": game_id, "gameCreation": 1777329662882, "gameVersion": "9.4.1",
            "teams": [{"teamId": 100, "win": "Win"}, {"teamId": 200, "win": "Fail"}], "participants": parts}
    if identities:
        # made-up player ids for the test
        body["participantIdentities"] = [{"participantId": i + 1, "player": {"summonerId": f"s{i}"}} for i in range(10)]
    return json.dumps(body)


def test_match_ingest_reasons_and_exact_long_ids(spark):
    big = (1 << 53) + 1
    champs = list(range(1, 11))
    two_supports = [("TOP", "SOLO"), ("JUNGLE", "NONE"), ("MIDDLE", "SOLO"), ("BOTTOM", "DUO_CARRY"), ("BOTTOM", "DUO_SUPPORT"),
                    ("TOP", "SOLO"), ("JUNGLE", "NONE"), ("MIDDLE", "SOLO"), ("BOTTOM", "DUO_SUPPORT"), ("BOTTOM", "DUO_SUPPORT")]
    none_lane = [("TOP", "SOLO"), ("NONE", "DUO")] + two_supports[2:5] + two_supports[:4] + [("BOTTOM", "DUO_SUPPORT")]
    juggle = [("TOP", "SOLO"), ("JUGGLE", "NONE"), ("MIDDLE", "SOLO"), ("BOTTOM", "DUO_CARRY"), ("BOTTOM", "DUO_SUPPORT")] * 2
    rows = [
        (big, "2026-05-01 00:00:00", 200, _match_body(big, champs)),
        (big, "2026-05-02 00:00:00", 200, _match_body(big, list(range(11, 21)))),  # later fetch wins
        (2, "2026-05-01 00:00:00", 200, _match_body(2, champs, two_supports)),
        (3, "2026-05-01 00:00:00", 200, _match_body(3, champs, none_lane)),
        (4, "2026-05-01 00:00:00", 200, _match_body(4, champs)[:-40]),  # truncated body
        (5, "2026-05-01 00:00:00", 429, None),
        (6, "2026-05-01 00:00:00", 200, _match_body(6, champs, juggle, identities=False)),
    ]
    payloads = spark.createDataFrame(rows, "game_id bigint, fetched_at string, status int, body string").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp"))
    matches, quarantine = ing.ingest_matches(payloads)
    got = {r["game_id"]: r for r in matches.collect()}
    assert set(got) == {big, 6}
    assert got[big]["win_top"] == 11 and got[big]["fail_sup"] == 20
    assert got[6]["win_jug"] == 2
    reasons = {r["game_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {2: "bad_roles", 3: "none_lane", 4: "malformed", 5: "failed"}
    picks = ing.player_picks(ing.latest_valid(ing.parse_matches(payloads))).collect()
    assert {r["game_id"] for r in picks} == {big}


def test_full_draft_has_no_candidates_and_exhausted_pool_is_reported(spark):
    champs = _champions(spark, range(1, 13))
    lookup = TraitLookup(load_catalog(champs))
    pools_df = spark.createDataFrame(
        [(r, c) for r, c in [("top", 1), ("jug", 2), ("mid", 3), ("bot", 4), ("sup", 5), ("sup", 6), ("top", 7), ("top", 8)]],
        "role string, champion_id int",
    )
    pools = dr.PoolLookup(pools_df, lookup)
    drafts = spark.createDataFrame(
        [
            (1, [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]),  # full draft
            (2, [0, 2, 3, 4, 5, 7, 9, 10, 11, 12]),  # open top: candidates 1 and 8
            (3, [1, 2, 3, 4, 0, 6, 9, 10, 11, 5]),  # open support, its pool is used up
        ],
        "request_id bigint, lineup array<int>",
    )
    cands = dr.draft_candidates(drafts, lookup, pools).select("request_id", "champion_id").collect()
    assert sorted(map(tuple, cands)) == [(2, 1), (2, 8)]
    search_drafts = dr.search_drafts(drafts, lookup)
    population, unfillable = gs.seed_population(search_drafts, pools, size=4, seed=1)
    assert {r[0] for r in unfillable.collect()} == {3}
    assert {r["request_id"] for r in population.collect()} == {2}


def test_zero_total_fitness_picks_the_first(spark):
    pop = spark.createDataFrame(
        [(1, i, "mature", [i, 20, 30, 40, 50, 60, 70, 80, 90, 100], 0.0, [0]) for i in range(1, 5)],
        "request_id bigint, individual_id bigint, cohort string, lineup array<int>, fitness double, open_slots array<int>",
    )
    pairs = gs.select_parents(pop, seed=3).collect()
    assert len(pairs) == 4
    assert all(list(r["first"])[0] == 1 and list(r["second"])[0] == 1 for r in pairs)


def test_tied_scores_go_to_the_lowest_id(spark):
    champs = _champions(spark, range(1, 13), same_traits=True)
    lookup = TraitLookup(load_catalog(champs))
    pools = dr.PoolLookup(spark.createDataFrame([("top", 7), ("top", 3), ("top", 11)], "role string, champion_id int"), lookup)
    drafts = spark.createDataFrame([(1, [0, 2, 4, 5, 6, 8, 9, 10, 12, 1])], "request_id bigint, lineup array<int>")

    def constant_scorer(df):
        return df.withColumn("win_probability", F.lit(0.5))

    best = dr.recommend_last_pick(drafts, lookup, pools, constant_scorer).collect()
    assert [(r["champion_id"], r["role"]) for r in best] == [(3, "top")]


@pytest.mark.parametrize("newest_first", [False, True])
def test_stream_stats_follow_the_newest_fetch(spark, scratch_dir, newest_first):
    from draftwise.streaming import matches as stream

    old = (7, "2026-05-01 00:00:00", 200, _match_body(7, list(range(1, 11))))
    new = (7, "2026-05-03 00:00:00", 200, _match_body(7, list(range(11, 21))))
    schema = "game_id bigint, fetched_at string, status int, body string"

    def batch(row):
        return spark.createDataFrame([row], schema).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))

    root = f"{scratch_dir}/state-{newest_first}"
    for i, row in enumerate([new, old] if newest_first else [old, new]):
        stream.process_batch(batch(row), i, root)
    champs = _champions(spark, range(1, 21))
    stats = {r["champion_id"]: (r["count_win"], r["count_fail"]) for r in stream.champion_stats(spark, root, champs).collect()}
    assert stats == {c: (1, 0) if c <= 15 else (0, 1) for c in range(11, 21)}
    table = stream.match_table(spark, root).collect()
    assert [(r["game_id"], r["win_top"]) for r in table] == [(7, 11)]


def test_champions_of_a_game_are_looked_up_together(spark):
    champs = _champions(spark, range(1, 21))
    pairs = spark.createDataFrame([(1, 20), (1, 21), (None, 2), (None, 21), (0, 0)], "a int, b int")
    found = pairs.select(TraitLookup(load_catalog(champs)).all_known(["a", "b"])).collect()
    assert [x for x, in found] == [True, False, False, False, False]
    assert pairs.where(TraitLookup(load_catalog(champs.limit(0))).all_known(["a", "b"])).isEmpty()
