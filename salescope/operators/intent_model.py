"""A learned question-intent classifier, as an alternative to the cue rules.

A Spark ML pipeline -- word and bigram hashing TF-IDF over the normalised
text, multinomial logistic regression -- trained on annotated questions.
Questions whose id is divisible by 5 are held out from fitting and used to
report accuracy. Training and scoring are distributed; only the fitted
coefficients live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, SQLTransformer, StringIndexer, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.text import is_blank, normalize

INTENTS = ["kpi_lookup", "ranking", "comparison", "trend", "contribution", "diagnostic", "anomaly", "summary"]
HOLDOUT_MODULUS = 5


def prepared(questions: DataFrame) -> DataFrame:
    return questions.dropDuplicates(["question_id"]).filter(~is_blank(F.col("text"))).withColumn("norm", normalize(F.col("text")))


def pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="intent_label", outputCol="label", handleInvalid="keep"),
        Tokenizer(inputCol="norm", outputCol="words"),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(family="multinomial", maxIter=40, regParam=0.01, elasticNetParam=0.0),
    ])


def fit(questions: DataFrame) -> PipelineModel:
    """Fit on labelled questions outside the hold-out."""
    train = prepared(questions).filter(F.col("intent_label").isin(INTENTS) & (F.col("question_id") % HOLDOUT_MODULUS != 0))
    return pipeline().fit(train)


def predict(model: PipelineModel, questions: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(prepared(questions).withColumn("intent_label", F.lit(None).cast("string")))
    back = IndexToString(inputCol="prediction", outputCol="predicted_intent", labels=labels)
    return back.transform(scored).select("question_id", "predicted_intent")


def holdout_accuracy(model: PipelineModel, questions: DataFrame) -> float:
    held = prepared(questions).filter(F.col("intent_label").isin(INTENTS) & (F.col("question_id") % HOLDOUT_MODULUS == 0))
    pred = predict(model, held).join(held.select("question_id", "intent_label"), "question_id")
    row = pred.agg(F.avg((F.col("predicted_intent") == F.col("intent_label")).cast("double"))).first()
    return float(row[0] or 0.0)
