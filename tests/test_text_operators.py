"""Question cues, number display and faithfulness checks on small hand-built rows.

All question and answer texts below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from salescope.operators import faithfulness as fa
from salescope.operators import questions as q
from salescope.operators.replies import replies
from salescope.sources.tables import ANSWERS_SCHEMA, QUESTIONS_SCHEMA


def _questions(spark, texts):
    rows = [(i, 1, None, t, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, QUESTIONS_SCHEMA)


def test_classification_follows_cue_rules(spark):
    wanted = [
        ("profit so far, in total?", {"status": "answered", "operation": "kpi_lookup", "metric": "profit"}),
        ("rank every country by highest cost", {"operation": "ranking", "dimension": "country", "metric": "cost", "sort_direction": "descending"}),
        ("the bottom 4 countries for revenue", {"operation": "ranking", "sort_direction": "ascending", "row_limit": 4, "metric": "revenue"}),
        ("put cost next to profit: compare", {"operation": "comparison", "metric": "cost", "secondary_metric": "profit"}),
        ("why did cost go up in spring", {"operation": "diagnostic", "metric": "cost"}),
        ("\t \n", {"status": "unsupported", "code": "empty_question"}),
        ("cost " * 500, {"status": "unsupported", "code": "question_too_long"}),
        ("the weather on Mars", {"status": "interpretation_unavailable"}),
    ]
    out = {r["question_id"]: r for r in q.classify_questions(_questions(spark, [t for t, _ in wanted])).collect()}
    for i, (text, parts) in enumerate(wanted):
        assert {k: out[i][k] for k in parts} == parts, text


def test_language_and_forecast(spark):
    texts = ["कुल लागत बताओ", "cost kitna tha", "Forecast the cost of May", "Goodwill cost"]
    feats = {r["question_id"]: r for r in q.question_features(_questions(spark, texts)).collect()}
    assert [feats[i]["language"] for i in range(4)] == ["hindi", "hinglish", "english", "english"]
    assert [feats[i]["forecast"] for i in range(4)] == [False, False, True, False]


def _answers(spark, rows):
    full = [(i, i, None, "standard", "english", "deterministic", cur, text, facts, ev) for i, (text, facts, ev, cur) in enumerate(rows)]
    return spark.createDataFrame(full, ANSWERS_SCHEMA)


def _fact(metric=None, value=None, dv=None, pct=None, period=None, label=None):
    return (label, metric, value, None, dv, pct, period)


def test_faithfulness_names_each_unsupported_claim(spark):
    facts = [_fact("cost", 7_250.0, dv="Harbour", label="Harbour")]
    cases = [
        ("Harbour's cost came to 7.25K.", []),
        ("Its cost came to 9.9M.", ["unsupported_number"]),
        ("Its cost came to £7.25K.", ["unsupported_currency"]),
        ("The lowest cost was found in Meadow.", ["unsupported_ranked_category"]),
        ("Cost rose after a marketing campaign.", ["unsupported_external_cause"]),
        ("Cost is projected to fall.", ["unsupported_forecast"]),
        ("Units were flat.", ["unsupported_metric"]),
        ("\n\t", ["invalid_text"]),
    ]
    verdicts = {r["answer_id"]: r for r in fa.verdicts(_answers(spark, [(t, facts, [], None) for t, _ in cases])).collect()}
    for i, (text, reasons) in enumerate(cases):
        found = [r.split(":")[0] for r in verdicts[i]["reasons"]]
        assert (verdicts[i]["valid"], found) == (not reasons, reasons), text


def test_signs_may_turn_into_words(spark):
    facts = [_fact("profit", 640.0, pct=-3.7)]
    df = _answers(spark, [("A drop of 3.7%: profit is 640.", facts, [], None), ("Profit: 640; 3.70% less.", facts, [], None)])
    assert all(r["valid"] for r in fa.verdicts(df).collect())


def test_number_tokens(spark):
    df = _answers(spark, [("From 1,250 up to 2.5K in 2023-07; now 5\n", [], [], None)])
    toks = df.select(F.explode(fa.number_tokens(F.col("text"))).alias("t")).select("t.*").collect()
    assert [(t["token"], t["number"]) for t in toks] == [("1,250", 1250.0), ("2.5K", 2500.0), ("2023", 2023.0), ("-07", -7.0), ("5", 5.0)]


def test_replies_offer_choices(spark):
    texts = ["cost in total?", "forecast the cost of May", "the weather on Mars", "share of revenue", "", "the contribution to cost"]
    datasets = spark.createDataFrame([(1,)], "dataset_id long")
    found = {r["question_id"]: r for r in replies(_questions(spark, texts), datasets).collect()}
    assert 0 not in found
    assert [found[i]["kind"] for i in (1, 2, 4)] == ["forecast", "interpretation_unavailable", "unsupported"]
    assert found[5]["kind"] == "needs_clarification" and found[5]["choices"] == ["region", "country", "item_type", "sales_channel"]
    for r in found.values():
        assert r["reply"].strip() and not any(c.isdigit() or c == "_" for c in r["reply"])
        assert all(c.replace("_", " ") in r["reply"] for c in r["choices"])
    missing = replies(_questions(spark, texts[:1]), datasets.where("false")).collect()
    assert [r["kind"] for r in missing] == ["insufficient_data"]
