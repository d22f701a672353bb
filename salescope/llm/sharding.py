"""Sharding by balanced label propagation.

Documents with equal texts are linked. Groups of linked documents that make up a
noticeable part of a shard are few; they are placed first, largest first, each
whole in the fullest shard that has room for it. A group that fits nowhere, such
as one larger than a shard, takes the emptiest shards in turn.

The documents of the many small groups start in shards that a hash gives; then,
round by round, they move to the shard where most of their neighbours are. Moves
between two shards are limited by a quota: as many may go one way as come the
other way, plus the room that is left. Documents without links take no room from
them: they leave a shard for every linked document that arrives, so they are
dealt last, to what the others leave free. A group is held as its number of
documents in each shard, at most one row for each shard however many copies
there are, and ends in the shard where most of it is.

At the end the documents outside the large groups are numbered shard by shard and
group by group, and the numbers are cut into runs that fill the shards exactly. So
the shards' document counts differ by one at most, and a run's border can split
one small group only; documents without links stand around the borders.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import numbered, stored

ROUNDS = 6
#: Part of a shard's room by which small groups may exceed it while documents move. The final cut takes it away.
SLACK = 0.25
#: Groups of at least this part of a shard are placed one by one; there are at most ``shards`` / ``LARGE`` of them.
LARGE = 1 / 64


def place_large(groups: list[tuple[int, int, int]], room: list[int]) -> list[tuple[int, int, int, int]]:
    """Place groups (id, first place, documents) in shards and take what they fill from ``room``.

    Gives runs (id, first place, end, shard): one for each group that fits in a shard.
    """
    left = [(-n, group, first) for group, first, n in groups]
    heapq.heapify(left)
    runs = []
    while left:
        n, group, first = heapq.heappop(left)
        fitting = [s for s, free in enumerate(room) if free >= -n]
        shard = min(fitting, key=room.__getitem__) if fitting else room.index(max(room))
        taken = min(-n, room[shard])
        room[shard] -= taken
        runs.append((group, first, first + taken, shard))
        if taken < -n:
            heapq.heappush(left, (n + taken, group, first + taken))
    return runs


def _quotas(wanted: dict[tuple[int, int], int], sizes: dict[int, int], room: list[int]) -> dict[tuple[int, int], float]:
    """The part of the wanted moves between each two shards that may be made."""
    entering = {t: sum(n for (_, to), n in wanted.items() if to == t) for t in range(len(room))}
    allowed = {}
    for (s, t), n in wanted.items():
        free = max(0.0, room[t] * (1 + SLACK) - sizes.get(t, 0)) * n / entering[t]
        allowed[s, t] = min(1.0, (wanted.get((t, s), 0) + free) / n)
    return allowed


def _fullest(groups: DataFrame) -> DataFrame:
    """The shard of each group that holds most of it, as ``to``."""
    best = F.max(F.struct("n", F.xxhash64("group", "shard").alias("_tie"), "shard"))
    return groups.groupBy("group").agg(best["shard"].alias("to"), F.sum("n").alias("_all"))


def propagate(groups: DataFrame, room: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Move the rows of (``group``, ``shard``, ``n``) towards each group's fullest shard under quotas.

    ``room`` is how many of these documents each shard can take. At most the
    square of the number of shards comes to the driver in a round.
    """
    spark = groups.sparkSession
    sizes = {r["shard"]: r["n"] for r in groups.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    for step in range(rounds):
        moves = stored(groups.join(_fullest(groups).drop("_all"), "group").select("group", "shard", "n", "to"), "moves")
        wanted = {
            (r["shard"], r["to"]): r["n"] for r in moves.where("shard != to").groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()
        }
        if not wanted:
            return groups
        quotas = spark.createDataFrame([(s, t, q) for (s, t), q in _quotas(wanted, sizes, room).items()], "shard int, to int, _part double")
        # A fraction of a large entry moves; a hash decides for what is left over.
        chance = F.pmod(F.xxhash64("group", "shard", F.lit(step)), F.lit(1 << 20)) / (1 << 20)
        decided = moves.join(F.broadcast(quotas), ["shard", "to"], "left").withColumn(
            "_moved", F.coalesce(F.floor(F.col("n") * F.col("_part") + chance), F.lit(0))
        )
        after = decided.select("group", F.explode(F.array(
            F.struct(F.col("shard"), (F.col("n") - F.col("_moved")).alias("n")), F.struct(F.col("to").alias("shard"), F.col("_moved").alias("n"))
        )).alias("_now")).select("group", "_now.*").where("n > 0")
        groups = stored(after.groupBy("group", "shard").agg(F.sum("n").alias("n")), "groups")
        changes = decided.where("_moved > 0").groupBy("shard", "to").agg(F.sum("_moved").alias("n")).collect()
        for r in changes:
            sizes[r["shard"]] -= r["n"]
            sizes[r["to"]] = sizes.get(r["to"], 0) + r["n"]
    return groups


def _run_of(place: Column, lengths: list[int]) -> Column:
    """Which of the consecutive runs of these lengths a place from 0 lies in."""
    ends = F.array(*[F.lit(e).cast("long") for e in accumulate(lengths)])
    return F.size(F.filter(ends, lambda end: end <= place))


def shard_documents(docs: DataFrame, shards: int = 24, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Deal all documents to ``shards`` shards of equal counts that keep equal texts together.

    Columns: the key, ``size`` (bytes of the text and 8 more), ``text_crc32``,
    ``shard`` and ``slot``, the gapless place in the shard from 0. Null texts count as
    empty ones and are linked with them; keys may repeat or be null. Shards
    stay empty if there are fewer documents. Other columns are not read.
    """
    data = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    rows = docs.select(
        F.col(key).alias("_key"), (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.xxhash64(data, F.crc32(data)).alias("group"),
    )
    # Numbered by group, a document's place in its group tells which of the group's shards it goes to.
    placed = numbered(rows, [F.col("group"), F.col("_key"), F.rand(3)], "shard-groups", "_at")
    counts = stored(placed.groupBy("group").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")), "group-sizes")
    total = counts.agg(F.sum("_n")).first()[0] or 0
    room = [(s + 1) * total // shards - s * total // shards for s in range(shards)]
    linked, large = F.col("_n") > 1, F.col("_n") >= total / shards * LARGE
    runs, used = [], [0] * shards
    for group, first, end, shard in place_large([tuple(r) for r in counts.where(linked & large).collect()], room):
        runs.append((group, first, end, shard, used[shard]))
        used[shard] += end - first
    runs = F.broadcast(docs.sparkSession.createDataFrame(runs, "group long, _from long, _end long, shard int, _slot long"))

    spread = F.least(F.col("_n"), F.lit(shards))
    copies = counts.where(linked & ~large).withColumn("_copy", F.explode(F.sequence(F.lit(0), (spread - 1).cast("int"))))
    start = _run_of(F.pmod(F.xxhash64("group", "_copy"), F.lit(max(sum(room), 1))), room)
    part = F.floor((F.col("_copy") + 1) * F.col("_n") / spread) - F.floor(F.col("_copy") * F.col("_n") / spread)
    small = copies.select("group", start.alias("shard"), part.alias("n")).groupBy("group", "shard").agg(F.sum("n").alias("n"))
    labels = stored(_fullest(propagate(stored(small, "first-shards"), room)), "group-shards")
    taken = {r["to"]: r["n"] for r in labels.groupBy("to").agg(F.sum("_all").alias("n")).collect()}
    free = [max(0, n - taken.get(s, 0)) for s, n in enumerate(room)]

    alone = _run_of(F.pmod(F.xxhash64("group", F.lit(shards)), F.lit(max(sum(free), 1))), free)
    others = placed.join(runs.select("group").distinct(), "group", "left_anti").join(labels, "group", "left").select(
        "_key", "size", "text_crc32", "group", F.coalesce("to", alone).alias("_label"), F.col("_at").alias("_order"),
        F.when(F.col("to").isNotNull(), 1).otherwise(F.pmod("group", F.lit(2)) * 2).alias("_side"),
    )
    others = numbered(others, [F.col("_label"), F.col("_side"), F.col("group"), F.col("_order")], "shards", "_place")
    before = F.array(*[F.lit(e - u).cast("long") for e, u in zip(accumulate([0, *room[:-1]]), used, strict=True)])
    others = others.withColumn("shard", _run_of(F.col("_place"), room)).withColumn("slot", F.col("_place") - before[F.col("shard")])
    together = placed.join(runs, "group").where("_at >= _from and _at < _end").withColumn("slot", F.expr("_slot + _at - _from"))
    columns = [F.col("_key").alias(key), "size", "text_crc32", "shard", "slot"]
    return others.select(*columns).unionByName(together.select(*columns))
