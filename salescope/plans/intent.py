"""Learned intent job: fit, report hold-out accuracy, save the model, predict all."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import intent_model as im
from salescope.session import work_dir
from salescope.sources.tables import read_table

log = logging.getLogger(__name__)


def learned_question_intent(spark: SparkSession, root: str) -> DataFrame:
    questions = read_table(spark, root, "questions")
    model = im.fit(questions)
    accuracy = im.holdout_accuracy(model, questions)
    base = work_dir(spark, "intent_model")
    model.write().overwrite().save(f"{base}/model")
    spark.createDataFrame([(json.dumps({"holdout_accuracy": accuracy}),)], "value string").write.mode("overwrite").text(f"{base}/metrics")
    log.info("question intent hold-out accuracy: %.4f", accuracy)
    return im.predict(model, questions)
