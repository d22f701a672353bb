"""Roll-ups, warehouse sales, totals by time asked and change explanations against reference SQL; summaries, names,
spellings, deliveries and benchmarks against plain computations."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescope.operators import benchmarks, deliveries, misspellings, spellings, summaries
from salescope.sources.tables import sales


def edits(a: str, b: str) -> int:
    """0, 1 or 2 for more."""
    if a == b:
        return 0
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1:
        return 2
    i = next((i for i, (x, y) in enumerate(zip(short, long, strict=False)) if x != y), len(short))
    return 1 if short[i + (len(short) == len(long)) :] == long[i + 1 :] else 2


def test_names_with_one_error_are_found_as_by_trying_all(spark):
    names = ["north", "emberlee", "far isles", "east far isles", "rhunland", "ab", "garden tools"]
    texts = [
        "sales of nrth", "in north", "emberle or emberlee", "the farisles", "far  isles".replace("  ", " "), "fa r isles", "east far isle",
        "rhunlandx and xrhunland", "rhumland", "hrunland", "ab", "abc", "gardens tools", "gardentools", "garde tool", "mberlee", "embeerlee", "",
    ]
    want = set()
    for text in texts:
        words = text.split()
        runs = {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)}
        for name in names:
            least = min((edits(run, name) for run in runs), default=2)
            if least == 0 or least == 1 and len(name) >= 6:
                want.add((text, name, least))
    known = spark.createDataFrame([(1, "country", n) for n in names], "dataset_id long, dimension string, name string")
    asked = spark.createDataFrame([(d, t) for t in texts for d in (1, 1, 2)], "dataset_id long, text string")
    found = [(r.text, r.name, r.edits) for r in misspellings.names_in_texts(asked, known).collect()]
    assert set(found) == want and len(found) == len(want)


def test_spellings_are_merged_and_stay_merged(spark, odd):
    rows = sales(spark, odd)
    made_up = rows.limit(6).withColumns({"region": F.element_at(F.array(*map(F.lit, ["É a", " é  A ", "é a", "é a", " \t", "E a"])), F.expr("cast(row_number() over (order by order_id, received_at) as int)"))})
    rows = rows.unionByName(made_up)
    values = spellings.clean_values(rows).cache()
    raw = Counter(r.region for r in rows.collect())
    found = {r.raw_value: (r.clean_value, r.rows) for r in values.where("dimension = 'region'").collect()}
    assert {v: n for v, (_, n) in found.items()} == {v: n for v, n in raw.items() if v is not None}
    assert [found[v][0] for v in ("É a", " é  A ", "é a", " \t", "E a")] == ["é a", "é a", "é a", None, "E a"]
    assert found["North "][0] == found["NORTH"][0] == "North"
    clean = spellings.with_clean_values(rows, values)
    assert clean.count() == rows.count() and clean.columns == rows.columns
    assert spellings.clean_values(clean).where("raw_value != clean_value").isEmpty()


def test_deliveries_differ_where_their_rows_do(spark, odd):
    rows = sales(spark, odd).withColumn("unit_price", F.when(F.col("order_id") % 7 == 0, F.lit(float("nan"))).otherwise(F.col("unit_price")))
    changed = rows.where("order_id % 5 != 0").unionByName(rows.where("order_id % 11 = 0")).withColumn(
        "region", F.when(F.col("order_id") % 13 == 0, F.concat("region", F.lit(" "))).otherwise(F.col("region"))
    )
    assert deliveries.differing_rows(rows, rows).isEmpty()
    before, after = (Counter(map(repr, df.collect())) for df in (rows, changed))
    want = {r: (before[r], after[r]) for r in before | after if before[r] != after[r]}
    for parts in (3, 1 << 16):
        found = deliveries.differing_rows(rows, changed, parts)
        copies = {repr(r): c for r, c in zip(found.select(*rows.columns).collect(), found.select("earlier_copies", "later_copies").collect(), strict=True)}
        assert {r: tuple(c) for r, c in copies.items()} == want


def test_peers_leave_out_the_dataset_itself(spark):
    rows = [(d, " Tea" if d % 2 else "TEA ", 10.0 * d, 10.0 * d - d * d) for d in range(1, 7)] + [(1, "Ink", 5.0, 9.0), (7, "tea", 0.0, 1.0), (8, " ", 1.0, 1.0), (2, "Ink", None, 1.0)]
    found = benchmarks.item_benchmarks(spark.createDataFrame(rows, "dataset_id long, item_type string, revenue double, cost double")).collect()
    margins = {d: 10.0 * d for d in range(1, 7)}
    by_item = defaultdict(dict)
    for r in found:
        by_item[r.item_type][r.dataset_id] = r
    assert set(by_item) == {"tea", "ink"} and set(by_item["tea"]) == set(range(1, 8))
    for d, r in by_item["tea"].items():
        assert r.peers == 6 and r.margin == (pytest.approx(margins[d]) if d < 7 else None)
        assert r.peer_margin == pytest.approx(statistics.median(m for other, m in margins.items() if other != d))
    alone = by_item["ink"][1]
    assert (alone.peers, alone.peer_margin, alone.peer_share) == (0, None, None) and alone.share == pytest.approx(100 * 5 / 15)
