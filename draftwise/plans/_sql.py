"""SQL fragments shared by the reference queries (DuckDB dialect) that tests
compare the jobs against. Tables are views named after the stored tables."""

# The ten pick rows of every match row: slot, role, outcome and champion id,
# repeated rows and null slots kept.
PICKS_CTE = """picks AS (
  SELECT game_id, 0 AS slot, 'top' AS role, true AS won, win_top AS champion_id FROM matches
  UNION ALL SELECT game_id, 1, 'jug', true, win_jug FROM matches
  UNION ALL SELECT game_id, 2, 'mid', true, win_mid FROM matches
  UNION ALL SELECT game_id, 3, 'bot', true, win_bot FROM matches
  UNION ALL SELECT game_id, 4, 'sup', true, win_sup FROM matches
  UNION ALL SELECT game_id, 5, 'top', false, fail_top FROM matches
  UNION ALL SELECT game_id, 6, 'jug', false, fail_jug FROM matches
  UNION ALL SELECT game_id, 7, 'mid', false, fail_mid FROM matches
  UNION ALL SELECT game_id, 8, 'bot', false, fail_bot FROM matches
  UNION ALL SELECT game_id, 9, 'sup', false, fail_sup FROM matches
)"""

# Champions whose five trait strings are each ten 0/1 characters.
VALID_CHAMPIONS_CTE = """valid_champions AS (
  SELECT champion_id, name, p, q, w, e, r FROM champions
  WHERE regexp_full_match(coalesce(p, ''), '[01]{10}') AND regexp_full_match(coalesce(q, ''), '[01]{10}')
    AND regexp_full_match(coalesce(w, ''), '[01]{10}') AND regexp_full_match(coalesce(e, ''), '[01]{10}')
    AND regexp_full_match(coalesce(r, ''), '[01]{10}')
)"""
