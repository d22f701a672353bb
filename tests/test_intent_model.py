"""The learned intent classifier beats the required hold-out accuracy."""

from __future__ import annotations

from salescope.operators import intent_model as im
from salescope.sources.tables import read_table


def test_holdout_accuracy(spark, sf001):
    questions = read_table(spark, sf001, "questions")
    model = im.fit(questions)
    assert im.holdout_accuracy(model, questions) >= 0.85
    predicted = im.predict(model, questions)
    assert predicted.filter(~predicted.predicted_intent.isin(im.INTENTS)).count() == 0
