"""Reference SQL stating what the jobs compute, for checking them.

Each constant is a DuckDB query over the input tables, registered as views
under their table names (``allow_list``, ``item_lookup_cells``,
``user_factors`` and so on).  The SQL is written for clarity, not speed: it
scores every user against every item with a plain cross join, which is fine
for the small folders it checks and is exactly what the Spark plans avoid.

Results that are packed text with Java-formatted numbers, written tables,
trained models and approximate answers have no entry here; their tests
compare parsed values or properties instead.
"""

from __future__ import annotations

# -- shared fragments -------------------------------------------------------------

_RANK = "(SELECT CAST(rank AS INTEGER) FROM model_metadata)"

_VALID_VECTOR = (
    "features IS NOT NULL AND len(features) = " + _RANK + " AND "
    "list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))"
)

def _dot(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}, {b}), lambda p: p[1] * p[2]))"


_PARSE_ID = "CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END"


def _current(table: str, family: str, qualifier: str) -> str:
    return f"""
    SELECT row_key, value, ts FROM (
        SELECT row_key, value, ts,
               row_number() OVER (PARTITION BY row_key ORDER BY ts DESC) AS rn
        FROM {table} WHERE family = '{family}' AND qualifier = '{qualifier}'
    ) WHERE rn = 1"""


_LOOKUPS = f"""
    cur_item AS ({_current('item_lookup_cells', 'lookup', 'lookup_id')}),
    cur_user AS ({_current('user_lookup_cells', 'lookup', 'lookup_id')}),
    item_lookup AS (
        SELECT row_key AS item_key, CAST({_PARSE_ID} AS BIGINT) AS item_id FROM cur_item
        WHERE {_PARSE_ID} IS NOT NULL),
    user_lookup AS (
        SELECT row_key AS user_key, CAST({_PARSE_ID} AS BIGINT) AS user_id FROM cur_user
        WHERE {_PARSE_ID} IS NOT NULL)"""

_ELIGIBLE = """
    kept AS (
        SELECT split_part(a.line, ' ', 1) AS item_key, a.line FROM allow_list a
        WHERE NOT EXISTS (SELECT 1 FROM deny_list d WHERE d.line = a.line)),
    eligible AS (
        SELECT k.item_key, k.line, l.item_id FROM kept k JOIN item_lookup l USING (item_key))"""

_VALID = f"""
    vu AS (SELECT CAST(id AS BIGINT) AS id, CAST(features AS DOUBLE[]) AS features
           FROM user_factors WHERE {_VALID_VECTOR}),
    vi AS (SELECT CAST(id AS BIGINT) AS id, CAST(features AS DOUBLE[]) AS features
           FROM item_factors WHERE {_VALID_VECTOR})"""


def _top(k: int, items: str = "vi") -> str:
    return f"""
    scored AS (
        SELECT u.id AS user_id, i.id AS item_id,
               {_dot("u.features", "i.features")} AS score
        FROM vu u CROSS JOIN {items} i),
    top AS (
        SELECT user_id,
               CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER)
                   AS rank,
               item_id, score
        FROM scored QUALIFY rank <= {k})"""


_RESOLVED = f"""WITH {_LOOKUPS}, {_ELIGIBLE}, {_VALID}, {_top(3)},
    restricted AS (
        SELECT t.user_id, t.rank, e.item_key, t.score FROM top t JOIN eligible e USING (item_id)),
    resolved AS (
        SELECT u.user_key, r.rank, r.item_key, r.score
        FROM restricted r JOIN user_lookup u USING (user_id))"""

_STORED = """WITH cur AS (
    SELECT row_key, family, qualifier, value, ts FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rn
        FROM rec_store_cells) WHERE rn = 1)"""

_PARSED = _STORED + """,
    prod AS (
        SELECT row_key, value,
               CASE WHEN value LIKE '%;' THEN string_split(value, ';')[1:-2]
                    ELSE string_split(value, ';') END AS pieces
        FROM cur WHERE family = 'recommendation' AND qualifier = 'product'
          AND value IS NOT NULL AND value <> ''),
    ok AS (
        SELECT row_key, pieces FROM prod
        WHERE len(pieces) % 2 = 0
          AND list_bool_and(list_transform(
                generate_series(1, len(pieces) // 2),
                lambda i: TRY_CAST(pieces[2 * i] AS DOUBLE) IS NOT NULL))),
    parsed AS (
        SELECT row_key, CAST(i AS INTEGER) AS pos, pieces[2 * i - 1] AS item_key,
               CAST(pieces[2 * i] AS DOUBLE) AS score
        FROM ok, LATERAL (SELECT unnest(generate_series(1, len(pieces) // 2)) AS i))"""

# -- lists ---------------------------------------------------------------------------

KEY_LIST_LINES_SQL = "SELECT split_part(line, ' ', 1) AS item_key, line FROM allow_list"

SUBTRACT_LISTS_SQL = """
SELECT split_part(a.line, ' ', 1) AS item_key, a.line FROM allow_list a
WHERE NOT EXISTS (SELECT 1 FROM deny_list d WHERE d.line = a.line)"""

TOKENIZE_LIST_LINES_SQL = """
WITH t AS (
    SELECT line,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM campaign_list)
SELECT line, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos,
       unnest(toks) AS token
FROM t"""

FILTER_LINES_CONTAINING_SQL = "SELECT line FROM deny_list WHERE contains(line, 'recalled')"

LIST_CONFLICTS_SQL = """
SELECT a.k AS item_key, a.line AS allow_line, d.line AS deny_line
FROM (SELECT split_part(line, ' ', 1) AS k, line FROM allow_list) a
JOIN (SELECT split_part(line, ' ', 1) AS k, line FROM deny_list) d ON a.k = d.k"""

LIST_OVERLAP_SQL = """
SELECT a.k AS item_key, a.line AS allow_line, c.line AS campaign_line
FROM (SELECT split_part(line, ' ', 1) AS k, line FROM allow_list) a
JOIN (SELECT split_part(line, ' ', 1) AS k, line FROM campaign_list) c ON a.k = c.k"""

LIST_CONFLICT_KEYS_SQL = """
SELECT a.item_key, a.allow_lines, d.deny_lines
FROM (SELECT split_part(line, ' ', 1) AS item_key, CAST(count(*) AS BIGINT) AS allow_lines
      FROM allow_list GROUP BY 1) a
JOIN (SELECT split_part(line, ' ', 1) AS item_key, CAST(count(*) AS BIGINT) AS deny_lines
      FROM deny_list GROUP BY 1) d USING (item_key)"""

LIST_CONFLICTS_EMPTY_SQL = f"SELECT count(*) = 0 AS is_empty FROM ({LIST_CONFLICTS_SQL})"

LISTS_DISJOINT_SQL = """
WITH shared AS (
    SELECT DISTINCT split_part(line, ' ', 1) AS k FROM allow_list
    INTERSECT
    SELECT DISTINCT split_part(line, ' ', 1) FROM deny_list)
SELECT count(*) = 0 AS disjoint, CAST(count(*) AS BIGINT) AS shared_keys FROM shared"""

DUPLICATE_LIST_LINES_SQL = """
SELECT list_name, line, CAST(count(*) AS BIGINT) AS copies FROM (
    SELECT 'allow' AS list_name, line FROM allow_list
    UNION ALL SELECT 'deny', line FROM deny_list
    UNION ALL SELECT 'campaign', line FROM campaign_list)
GROUP BY list_name, line HAVING count(*) >= 2"""

FIRST_LIST_LINES_SQL = "SELECT line FROM campaign_list ORDER BY line LIMIT 2"

DENY_EFFECT_SUMMARY_SQL = """
WITH c AS (
    SELECT split_part(a.line, ' ', 1) AS item_key,
           CASE WHEN a.line IN (SELECT line FROM deny_list) THEN 'removed'
                WHEN split_part(a.line, ' ', 1) IN (SELECT split_part(line, ' ', 1) FROM deny_list)
                    THEN 'key_denied_only'
                ELSE 'kept' END AS outcome
    FROM allow_list a)
SELECT outcome, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT item_key) AS BIGINT) AS keys
FROM c GROUP BY outcome"""

# -- lookups -----------------------------------------------------------------------

DECODE_ITEM_LOOKUP_SQL = f"WITH {_LOOKUPS} SELECT item_key, item_id FROM item_lookup"

DECODE_USER_LOOKUP_SQL = f"WITH {_LOOKUPS} SELECT user_key, user_id FROM user_lookup"

INVALID_LOOKUP_CELLS_SQL = f"""WITH {_LOOKUPS}
SELECT 'item' AS lookup, row_key, value, ts FROM cur_item WHERE {_PARSE_ID} IS NULL
UNION ALL
SELECT 'user', row_key, value, ts FROM cur_user WHERE {_PARSE_ID} IS NULL"""

CURRENT_LOOKUP_CELLS_SQL = _current("item_lookup_cells", "meta", "name")

ELIGIBLE_ITEMS_SQL = f"WITH {_LOOKUPS}, {_ELIGIBLE} SELECT item_key, line, item_id FROM eligible"

ITEMS_BY_MODEL_ID_SQL = f"WITH {_LOOKUPS}, {_ELIGIBLE} SELECT item_id, item_key FROM eligible"

SHARED_LOOKUP_IDS_SQL = f"""WITH {_LOOKUPS}
SELECT 'item' AS lookup, item_id AS id, CAST(count(*) AS BIGINT) AS n_keys,
       list(item_key ORDER BY item_key) AS row_keys
FROM item_lookup GROUP BY item_id HAVING count(*) >= 2
UNION ALL
SELECT 'user', user_id, CAST(count(*) AS BIGINT), list(user_key ORDER BY user_key)
FROM user_lookup GROUP BY user_id HAVING count(*) >= 2"""

UNKNOWN_LIST_KEYS_SQL = f"""WITH {_LOOKUPS},
    keys AS (SELECT split_part(line, ' ', 1) AS item_key, CAST(count(*) AS BIGINT) AS lines
             FROM allow_list GROUP BY 1)
SELECT k.item_key, k.lines,
       CASE WHEN c.row_key IS NULL THEN 'no_cell' ELSE 'bad_value' END AS reason
FROM keys k LEFT JOIN cur_item c ON c.row_key = k.item_key
WHERE k.item_key NOT IN (SELECT item_key FROM item_lookup)"""

LOOKUP_MODEL_GAPS_SQL = f"""WITH {_LOOKUPS},
    fi AS (SELECT id, {_VALID_VECTOR} AS valid FROM item_factors),
    fu AS (SELECT id, {_VALID_VECTOR} AS valid FROM user_factors)
SELECT 'item' AS side, l.item_id AS id,
       CASE WHEN f.id IS NULL THEN 'no_vector' ELSE 'bad_vector' END AS problem
FROM (SELECT DISTINCT item_id FROM item_lookup) l LEFT JOIN fi f ON f.id = l.item_id
WHERE f.id IS NULL OR NOT f.valid
UNION ALL
SELECT 'item', id, 'no_key' FROM fi WHERE id NOT IN (SELECT item_id FROM item_lookup)
UNION ALL
SELECT 'user', l.user_id,
       CASE WHEN f.id IS NULL THEN 'no_vector' ELSE 'bad_vector' END
FROM (SELECT DISTINCT user_id FROM user_lookup) l LEFT JOIN fu f ON f.id = l.user_id
WHERE f.id IS NULL OR NOT f.valid
UNION ALL
SELECT 'user', id, 'no_key' FROM fu WHERE id NOT IN (SELECT user_id FROM user_lookup)"""

# -- model -------------------------------------------------------------------------

VALIDATE_FACTOR_MODEL_SQL = f"""
WITH f AS (
    SELECT 'user' AS side, id, features FROM user_factors
    UNION ALL SELECT 'item', id, features FROM item_factors),
c AS (
    SELECT side, id,
           CASE WHEN features IS NULL THEN 'null_vector'
                WHEN len(features) <> {_RANK} THEN 'wrong_length'
                WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_element'
                WHEN NOT list_bool_and(list_transform(features, lambda x: isfinite(x)))
                    THEN 'not_finite'
           END AS problem,
           CAST(len(features) AS INTEGER) AS length
    FROM f)
SELECT side, id, problem, length FROM c WHERE problem IS NOT NULL"""

TIED_ITEM_VECTORS_SQL = f"""WITH {_VALID},
    n AS (SELECT id, list_transform(features, lambda x: x + 0.0) AS vec FROM vi),
    g AS (SELECT vec, min(id) AS group_min_id, CAST(count(*) AS BIGINT) AS group_size
          FROM n GROUP BY vec HAVING count(*) >= 2)
SELECT n.id AS item_id, g.group_min_id, g.group_size FROM n JOIN g USING (vec)"""

SQUARE_IDS_SQL = """
SELECT id, CASE WHEN CAST(id AS HUGEINT) * id <= 9223372036854775807 THEN id * id END AS id_squared
FROM user_factors"""

RECOMMEND_TOP_K_SQL = f"WITH {_VALID}, {_top(3)} SELECT user_id, rank, item_id, score FROM top"

LAST_REC_SQL = f"""WITH {_VALID}, {_top(3)},
    last AS (SELECT user_id, max(rank) AS rank FROM top GROUP BY user_id)
SELECT u.id AS user_id, l.rank, t.item_id, t.score
FROM vu u LEFT JOIN last l ON l.user_id = u.id
LEFT JOIN top t ON t.user_id = l.user_id AND t.rank = l.rank"""

RECS_KEYED_BY_LAST_ITEM_SQL = f"""WITH {_VALID}, {_top(3)},
    g AS (SELECT user_id, list(item_id ORDER BY rank) AS item_ids,
                 list(score ORDER BY rank) AS scores FROM top GROUP BY user_id)
SELECT u.id AS user_id, CAST(g.item_ids[-1] AS VARCHAR) AS item_key,
       coalesce(g.item_ids, CAST([] AS BIGINT[])) AS item_ids,
       coalesce(g.scores, CAST([] AS DOUBLE[])) AS scores
FROM vu u LEFT JOIN g ON g.user_id = u.id"""

# -- the batch job -----------------------------------------------------------------

RESTRICT_TO_ELIGIBLE_SQL = f"""WITH {_LOOKUPS}, {_ELIGIBLE}, {_VALID}, {_top(3)}
SELECT t.user_id, t.rank, e.item_key, t.score FROM top t JOIN eligible e USING (item_id)"""

RESOLVE_USERS_SQL = _RESOLVED + " SELECT user_key, rank, item_key, score FROM resolved"

SCORED_ROW_COUNT_SQL = _RESOLVED + " SELECT CAST(count(*) AS BIGINT) AS n FROM resolved"

GROUP_RECS_SQL = (
    _RESOLVED
    + """
SELECT user_key,
       list({'rank': rank, 'item_key': item_key, 'score': score} ORDER BY rank, item_key, score) AS recs
FROM resolved GROUP BY user_key"""
)

RECOMMENDED_ITEM_COUNTS_SQL = (
    _RESOLVED
    + """
SELECT item_key, CAST(count(DISTINCT user_key) AS BIGINT) AS users,
       CAST(count(*) AS BIGINT) AS entries, CAST(min(rank) AS INTEGER) AS best_rank
FROM resolved GROUP BY item_key"""
)

CAMPAIGN_TARGETS_SQL = (
    _RESOLVED
    + """,
    camp AS (SELECT split_part(line, ' ', 1) AS item_key, CAST(count(*) AS BIGINT) AS campaigns
             FROM campaign_list GROUP BY 1)
SELECT r.user_key, r.item_key, CAST(min(r.rank) AS INTEGER) AS best_rank, c.campaigns
FROM resolved r JOIN camp c USING (item_key)
GROUP BY r.user_key, r.item_key, c.campaigns"""
)

USERS_WITHOUT_RECS_SQL = (
    _RESOLVED
    + """
SELECT l.user_key, l.user_id,
       coalesce((SELECT list(t.item_id ORDER BY t.rank) FROM top t WHERE t.user_id = l.user_id),
                CAST([] AS BIGINT[])) AS top_items
FROM user_lookup l
WHERE l.user_id IN (SELECT id FROM vu)
  AND l.user_key NOT IN (SELECT user_key FROM resolved)"""
)

ELIGIBLE_LAST_PICKS_SQL = f"""WITH {_LOOKUPS}, {_ELIGIBLE}, {_VALID}, {_top(3)},
    last AS (SELECT * FROM top QUALIFY rank = max(rank) OVER (PARTITION BY user_id))
SELECT l.user_id, l.item_id, e.item_key, l.score FROM last l JOIN eligible e USING (item_id)"""

ELIGIBLE_FIRST_TOP_K_SQL = f"""WITH {_LOOKUPS}, {_ELIGIBLE}, {_VALID},
    keys AS (SELECT item_id, min(item_key) AS item_key FROM eligible GROUP BY item_id),
    ci AS (SELECT * FROM vi WHERE id IN (SELECT item_id FROM keys)), {_top(3, 'ci')}
SELECT t.user_id, t.rank, t.item_id, k.item_key, t.score FROM top t JOIN keys k USING (item_id)"""

LAST_REC_AUDIT_SQL = f"""WITH {_VALID}, {_top(3)},
    last AS (SELECT * FROM top QUALIFY rank = max(rank) OVER (PARTITION BY user_id))
SELECT CAST(l.item_id AS VARCHAR) AS item_key, l.user_id, a.line, l.score
FROM last l JOIN allow_list a ON split_part(a.line, ' ', 1) = CAST(l.item_id AS VARCHAR)"""

SEGMENT_COVERAGE_SQL = (
    _RESOLVED
    + f""",
    seg AS ({_current('user_lookup_cells', 'profile', 'segment')})
SELECT s.value AS segment, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE l.user_id IN (SELECT id FROM vu)) AS BIGINT) AS scorable,
       CAST(count(*) FILTER (WHERE l.user_key IN (SELECT user_key FROM resolved)) AS BIGINT)
           AS published
FROM user_lookup l LEFT JOIN seg s ON s.row_key = l.user_key
GROUP BY s.value"""
)

RUN_SUMMARY_SQL = (
    _RESOLVED
    + f""",
    packed_users AS (SELECT DISTINCT user_key FROM resolved),
    bad_vectors AS ({VALIDATE_FACTOR_MODEL_SQL}),
    bad_cells AS (
        SELECT row_key FROM cur_item WHERE {_PARSE_ID} IS NULL
        UNION ALL SELECT row_key FROM cur_user WHERE {_PARSE_ID} IS NULL)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM vu) AS scored_users,
       (SELECT CAST(count(*) AS BIGINT) FROM eligible) AS eligible_entries,
       (SELECT CAST(count(*) AS BIGINT) FROM packed_users) AS published_users,
       (SELECT CAST(count(*) AS BIGINT) FROM resolved) AS entries,
       (SELECT CAST(count(DISTINCT item_key) AS BIGINT) FROM resolved) AS distinct_items,
       (SELECT CAST(count(*) AS BIGINT) FROM bad_vectors) AS invalid_vectors,
       (SELECT CAST(count(*) AS BIGINT) FROM bad_cells) AS invalid_lookup_cells"""
)

# -- the result store ---------------------------------------------------------------

CURRENT_STORE_CELLS_SQL = _STORED + " SELECT row_key, family, qualifier, value, ts FROM cur"

PARSE_STORED_RECS_SQL = _PARSED + " SELECT row_key, pos, item_key, score FROM parsed"

REJECTED_STORED_RECS_SQL = (
    _PARSED.split(",\n    ok AS")[0]
    + """
SELECT row_key, value FROM prod
WHERE len(pieces) % 2 <> 0
   OR NOT list_bool_and(list_transform(
          generate_series(1, len(pieces) // 2),
          lambda i: TRY_CAST(pieces[2 * i] AS DOUBLE) IS NOT NULL))"""
)

STORED_RECS_WITH_DENIED_ITEMS_SQL = (
    _PARSED
    + """
SELECT row_key, pos, item_key FROM parsed
WHERE item_key IN (SELECT split_part(line, ' ', 1) FROM deny_list)"""
)

# -- ratings -------------------------------------------------------------------------

ITEM_RATING_COUNTS_SQL = """
SELECT f.id AS item_id, coalesce(c.n, 0) AS n_ratings
FROM item_factors f
LEFT JOIN (SELECT item_id, CAST(count(*) AS BIGINT) AS n FROM ratings GROUP BY item_id) c
    ON c.item_id = f.id"""

REJECTED_RATINGS_SQL = """
SELECT * FROM ratings WHERE rating IS NULL OR rating < 0.5 OR rating > 5.0"""

SCORE_RATED_PAIRS_SQL = f"""WITH {_VALID}
SELECT p.user_id, p.item_id, {_dot("u.features", "i.features")} AS score
FROM (SELECT DISTINCT user_id, item_id FROM ratings) p
JOIN vu u ON u.id = p.user_id JOIN vi i ON i.id = p.item_id"""

EVALUATE_MODEL_RMSE_SQL = f"""WITH {_VALID},
    e AS (SELECT {_dot("u.features", "i.features")} - r.rating AS err
          FROM ratings r JOIN vu u ON u.id = r.user_id JOIN vi i ON i.id = r.item_id
          WHERE r.rating IS NOT NULL AND r.rating BETWEEN 0.5 AND 5.0)
SELECT CAST(count(*) AS BIGINT) AS n, sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae FROM e"""


LIST_ENTRY_HISTORY_SQL = """
WITH a AS (SELECT split_part(line, ' ', 1) AS item_key, line, count(*) AS copies FROM allow_list GROUP BY ALL),
d AS (SELECT split_part(line, ' ', 1) AS item_key, line, count(*) AS copies FROM deny_list GROUP BY ALL),
c AS (SELECT split_part(line, ' ', 1) AS item_key, line, count(*) AS copies FROM campaign_list GROUP BY ALL)
SELECT item_key, 'allow' AS list_name, line, copies,
       CASE WHEN EXISTS (SELECT 1 FROM d WHERE d.line = a.line) THEN 'removed'
            WHEN EXISTS (SELECT 1 FROM d WHERE d.item_key = a.item_key) THEN 'key_denied_only'
            ELSE 'kept' END AS outcome FROM a
UNION ALL
SELECT item_key, 'deny', line, copies,
       CASE WHEN EXISTS (SELECT 1 FROM a WHERE a.line = d.line) THEN 'removes' ELSE 'no_effect' END
FROM d WHERE EXISTS (SELECT 1 FROM a WHERE a.item_key = d.item_key)
UNION ALL
SELECT item_key, 'campaign', line, copies,
       CASE WHEN EXISTS (SELECT 1 FROM a WHERE a.item_key = c.item_key
                         AND NOT EXISTS (SELECT 1 FROM d WHERE d.line = a.line)) THEN 'promotable' ELSE 'blocked' END
FROM c WHERE EXISTS (SELECT 1 FROM a WHERE a.item_key = c.item_key)"""

LATE_RATING_SHARE_SQL = """
SELECT item_id, count(*) AS n_ratings, late AS late_ratings, late / count(*) AS late_share
FROM (SELECT item_id, count(*) FILTER (rated_at::TIMESTAMPTZ < TIMESTAMPTZ '2025-01-01 00:00:00+00')
             OVER (PARTITION BY item_id) AS late FROM ratings)
GROUP BY item_id, late"""

PICK_OUTCOMES_SQL = f"""WITH {_LOOKUPS}, {_ELIGIBLE}, {_VALID}, {_top(3)}
SELECT user_id, rank, item_id,
       CASE WHEN item_id NOT IN (SELECT item_id FROM item_lookup) THEN 'unknown_item'
            WHEN item_id NOT IN (SELECT item_id FROM item_lookup JOIN allow_list ON item_key = split_part(line, ' ', 1))
            THEN 'not_listed'
            WHEN item_id NOT IN (SELECT item_id FROM eligible) THEN 'denied'
            WHEN user_id NOT IN (SELECT user_id FROM user_lookup) THEN 'unknown_user'
            ELSE 'published' END AS outcome
FROM top"""

CAMPAIGN_AUDIENCE_SQL = f"""WITH {_LOOKUPS}, {_VALID},
known AS (SELECT user_id, min(user_key) AS user_key FROM user_lookup GROUP BY user_id),
pairs AS (
    SELECT i.id AS item_id, user_id, user_key, {_dot("vu.features", "i.features")} AS score
    FROM vi i CROSS JOIN vu JOIN known ON user_id = vu.id
    WHERE i.id IN (SELECT item_id FROM item_lookup
                   WHERE item_key IN (SELECT split_part(line, ' ', 1) FROM campaign_list)))
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id) AS INTEGER) AS rank,
       user_id, user_key, score
FROM pairs QUALIFY rank <= 100"""

EVALUATE_TOP_K_SQL = f"""WITH {_VALID}, {_top(3)},
likes AS (
    SELECT DISTINCT user_id, item_id FROM ratings
    WHERE rating BETWEEN 4.0 AND 5.0 AND user_id IN (SELECT id FROM vu) AND item_id IN (SELECT id FROM vi)),
people AS (SELECT DISTINCT user_id FROM likes),
best AS (SELECT item_id FROM likes GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 3),
shown AS (
    SELECT 'model' AS method, user_id, item_id FROM top JOIN people USING (user_id)
    UNION ALL SELECT 'popular', user_id, item_id FROM people CROSS JOIN best),
judged AS (SELECT s.*, l.user_id AS fan FROM shown s LEFT JOIN likes l USING (user_id, item_id))
SELECT method, (SELECT count(*) FROM people) AS users, count(fan) AS hits, count(DISTINCT fan) AS hit_users,
       count(fan) / nullif(count(user_id), 0) AS precision
FROM (VALUES ('model'), ('popular')) m(method) LEFT JOIN judged USING (method) GROUP BY method"""


def oracle_queries() -> dict[str, str]:
    """Reference SQL per query name."""
    return {
        "list_entry_history": LIST_ENTRY_HISTORY_SQL,
        "late_rating_share": LATE_RATING_SHARE_SQL,
        "pick_outcomes": PICK_OUTCOMES_SQL,
        "campaign_audience": CAMPAIGN_AUDIENCE_SQL,
        "evaluate_top_k": EVALUATE_TOP_K_SQL,
        "key_list_lines": KEY_LIST_LINES_SQL,
        "subtract_lists": SUBTRACT_LISTS_SQL,
        "tokenize_list_lines": TOKENIZE_LIST_LINES_SQL,
        "filter_lines_containing": FILTER_LINES_CONTAINING_SQL,
        "list_conflicts": LIST_CONFLICTS_SQL,
        "list_overlap": LIST_OVERLAP_SQL,
        "lists_disjoint": LISTS_DISJOINT_SQL,
        "list_conflict_keys": LIST_CONFLICT_KEYS_SQL,
        "list_conflicts_empty": LIST_CONFLICTS_EMPTY_SQL,
        "segment_coverage": SEGMENT_COVERAGE_SQL,
        "duplicate_list_lines": DUPLICATE_LIST_LINES_SQL,
        "first_list_lines": FIRST_LIST_LINES_SQL,
        "deny_effect_summary": DENY_EFFECT_SUMMARY_SQL,
        "decode_item_lookup": DECODE_ITEM_LOOKUP_SQL,
        "decode_user_lookup": DECODE_USER_LOOKUP_SQL,
        "invalid_lookup_cells": INVALID_LOOKUP_CELLS_SQL,
        "current_lookup_cells": CURRENT_LOOKUP_CELLS_SQL,
        "eligible_items": ELIGIBLE_ITEMS_SQL,
        "items_by_model_id": ITEMS_BY_MODEL_ID_SQL,
        "shared_lookup_ids": SHARED_LOOKUP_IDS_SQL,
        "unknown_list_keys": UNKNOWN_LIST_KEYS_SQL,
        "lookup_model_gaps": LOOKUP_MODEL_GAPS_SQL,
        "validate_factor_model": VALIDATE_FACTOR_MODEL_SQL,
        "tied_item_vectors": TIED_ITEM_VECTORS_SQL,
        "square_ids": SQUARE_IDS_SQL,
        "recommend_top_k": RECOMMEND_TOP_K_SQL,
        "last_rec": LAST_REC_SQL,
        "recs_keyed_by_last_item": RECS_KEYED_BY_LAST_ITEM_SQL,
        "restrict_to_eligible": RESTRICT_TO_ELIGIBLE_SQL,
        "resolve_users": RESOLVE_USERS_SQL,
        "scored_row_count": SCORED_ROW_COUNT_SQL,
        "group_recs": GROUP_RECS_SQL,
        "recommended_item_counts": RECOMMENDED_ITEM_COUNTS_SQL,
        "campaign_targets": CAMPAIGN_TARGETS_SQL,
        "users_without_recs": USERS_WITHOUT_RECS_SQL,
        "eligible_last_picks": ELIGIBLE_LAST_PICKS_SQL,
        "eligible_first_top_k": ELIGIBLE_FIRST_TOP_K_SQL,
        "last_rec_audit": LAST_REC_AUDIT_SQL,
        "run_summary": RUN_SUMMARY_SQL,
        "current_store_cells": CURRENT_STORE_CELLS_SQL,
        "parse_stored_recs": PARSE_STORED_RECS_SQL,
        "stored_recs_with_denied_items": STORED_RECS_WITH_DENIED_ITEMS_SQL,
        "rejected_stored_recs": REJECTED_STORED_RECS_SQL,
        "rejected_ratings": REJECTED_RATINGS_SQL,
        "item_rating_counts": ITEM_RATING_COUNTS_SQL,
        "score_rated_pairs": SCORE_RATED_PAIRS_SQL,
        "evaluate_model_rmse": EVALUATE_MODEL_RMSE_SQL,
    }
