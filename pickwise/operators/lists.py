"""Operators on item lists: allow, deny and campaign lists of text lines.

An entry of a list is ``(item_key, line)``: the key is the text before the
first space, and the whole line is kept because two lines with the same key
are different entries.  Repeated lines are never collapsed, because they
repeat the item downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.functions.text import first_token, space_tokens


def key_lines(lines: DataFrame) -> DataFrame:
    """Key every line by its item key: ``item_key, line``; repeats kept."""
    return lines.select(first_token("line").alias("item_key"), F.col("line"))


def subtract_lists(allow: DataFrame, deny: DataFrame) -> DataFrame:
    """Allow entries whose exact line text occurs nowhere in the deny list.

    The comparison is on the whole line, so ``B recalled`` does not deny
    ``B sale``; one deny line removes every copy of its allow line, and
    unmatched repeats all stay (``[a, a, b, b] - [b] = [a, a]``).  This is a
    left anti join: ``exceptAll`` would keep a surplus ``b`` and
    ``subtract`` would collapse the two ``a`` rows.  The deny side is
    de-duplicated first so the join's build side stays as small as possible.
    """
    deny_lines = deny.select("line").distinct()
    return key_lines(allow).join(deny_lines, on="line", how="left_anti").select("item_key", "line")


def join_lists(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Pairs of entries of two lists with equal item keys.

    ``m`` lines of a key on the left and ``n`` on the right give ``m * n``
    rows, as an inner equi-join does.  Columns ``item_key, <left_name>,
    <right_name>``.  The join output is the requested result, and AQE splits
    a key that dominates one side (for example the empty key shared by blank
    lines) across several tasks.
    """
    lk = key_lines(left).withColumnRenamed("line", left_name)
    rk = key_lines(right).withColumnRenamed("line", right_name)
    return lk.join(rk, on="item_key", how="inner").select("item_key", left_name, right_name)


def shared_key_summary(left: DataFrame, right: DataFrame) -> DataFrame:
    """Whether two lists share no item key, and how many keys they share.

    One row ``disjoint boolean, shared_keys bigint``.  The keys of each side
    are de-duplicated before the semi join, so the work is bounded by the
    number of distinct keys, not by the pair count of a full join.
    """
    lk = key_lines(left).select("item_key").distinct()
    rk = key_lines(right).select("item_key").distinct()
    shared = lk.join(rk, on="item_key", how="left_semi")
    return shared.agg(F.count(F.lit(1)).alias("shared_keys")).select(
        (F.col("shared_keys") == 0).alias("disjoint"), F.col("shared_keys")
    )


def is_empty(df: DataFrame) -> DataFrame:
    """One row ``is_empty boolean``: true when ``df`` has no rows.

    Only the first row is ever looked for, so the check stops early.
    """
    return df.limit(1).agg((F.count(F.lit(1)) == 0).alias("is_empty"))


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per space-separated token: ``line, pos, token``.

    ``pos`` is the 0-based token position.  Trailing empty tokens are
    dropped, inner and leading ones kept, and a line of only spaces has no
    tokens.
    """
    return lines.select(
        F.col("line"), F.posexplode(space_tokens("line")).alias("pos", "token")
    ).select("line", F.col("pos").cast("int").alias("pos"), "token")


def filter_lines_containing(lines: DataFrame, needle: str) -> DataFrame:
    """Lines holding ``needle`` as a literal, case-sensitive substring."""
    return lines.where(F.col("line").contains(F.lit(needle))).select("line")


def first_lines(lines: DataFrame, n: int) -> DataFrame:
    """The first ``n`` lines ordered by their text in code-point order.

    Spark compares strings by their UTF-8 bytes, which orders them by code
    point.  ``orderBy(...).limit(n)`` runs as a per-partition top-n followed
    by one small merge, never as a global sort.
    """
    return lines.select("line").orderBy(F.col("line").asc()).limit(int(n))


def duplicate_lines(lists: dict[str, DataFrame]) -> DataFrame:
    """Lines that occur more than once in a list: ``list_name, line, copies``.

    The lists are tagged and unioned into one aggregation, so a single
    shuffle covers all of them; the count is combined map-side, so a line
    repeated millions of times costs one row per map task.
    """
    tagged = None
    for name, df in lists.items():
        part = df.select(F.lit(name).alias("list_name"), F.col("line"))
        tagged = part if tagged is None else tagged.unionByName(part)
    if tagged is None:
        raise ValueError("no lists given")
    return (
        tagged.groupBy("list_name", "line")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def deny_effect_summary(allow: DataFrame, deny: DataFrame) -> DataFrame:
    """How the deny list acts on each allow row, counted by outcome.

    * ``removed`` -- the exact line is on the deny list;
    * ``key_denied_only`` -- not removed, but a deny line has the same key
      (whole-line matching lets it through);
    * ``kept`` -- neither.

    One row per outcome that occurs: ``outcome, rows, keys``.  Both lookups
    are left joins of the distinct allow lines against de-duplicated deny
    lines and deny keys.
    """
    deny_lines = deny.select("line").distinct().withColumn("_line_hit", F.lit(True))
    deny_keys = key_lines(deny).select("item_key").distinct().withColumn("_key_hit", F.lit(True))
    # allow rows are counted per distinct line first, so repeated lines
    # reach the joins as one row each
    lines = allow.groupBy("line").agg(F.count(F.lit(1)).alias("_n"))
    classified = (
        lines.select(first_token("line").alias("item_key"), "line", "_n")
        .join(deny_lines, on="line", how="left")
        .join(deny_keys, on="item_key", how="left")
        .select(
            "item_key",
            "_n",
            F.when(F.col("_line_hit"), F.lit("removed"))
            .when(F.col("_key_hit"), F.lit("key_denied_only"))
            .otherwise(F.lit("kept"))
            .alias("outcome"),
        )
    )
    return classified.groupBy("outcome").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.countDistinct("item_key").alias("keys")
    )


def list_entry_history(allow: DataFrame, deny: DataFrame, campaign: DataFrame) -> DataFrame:
    """What became of each line whose item key is on the allow list.

    One row per distinct line of a list: ``item_key, list_name, line, copies,
    outcome``.  Allow lines are ``removed`` by an equal deny line,
    ``key_denied_only`` when only their key is denied, else ``kept``.  Deny
    lines have the outcome ``removes`` or ``no_effect``; campaign lines are
    ``promotable`` while an allow line of their key is left, else ``blocked``.
    """

    def folded(lines: DataFrame) -> DataFrame:
        return key_lines(lines).groupBy("item_key", "line").agg(F.count(F.lit(1)).alias("copies"))

    def flagged(rows: DataFrame, other: DataFrame, column: str, flag: str) -> DataFrame:
        return rows.join(other.select(column).distinct().withColumn(flag, F.lit(True)), column, "left")

    allowed, denied, promoted = folded(allow), folded(deny), folded(campaign)
    allowed = flagged(flagged(allowed, denied, "line", "same_line"), denied, "item_key", "same_key")
    keys = allowed.groupBy("item_key").agg(F.bool_or(F.col("same_line").isNull()).alias("left"))
    denied = flagged(denied.join(keys, "item_key"), allowed, "line", "same_line")
    promoted = promoted.join(keys, "item_key")

    outcomes = {
        "allow": (allowed, F.when(F.col("same_line"), "removed").when(F.col("same_key"), "key_denied_only").otherwise("kept")),
        "deny": (denied, F.when(F.col("same_line"), "removes").otherwise("no_effect")),
        "campaign": (promoted, F.when(F.col("left"), "promotable").otherwise("blocked")),
    }
    rows = [
        df.select("item_key", F.lit(name).alias("list_name"), "line", "copies", outcome.alias("outcome"))
        for name, (df, outcome) in outcomes.items()
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
