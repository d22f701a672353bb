"""Answer text jobs: display values, sentences, number claims and faithfulness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import faithfulness as fa
from salescope.operators import questions as q
from salescope.operators import rendering as rd
from salescope.session import work_dir
from salescope.sources.tables import read_table


def _answers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "answers")


def format_numbers(spark: SparkSession, root: str) -> DataFrame:
    return rd.format_numbers(_answers(spark, root))


def fact_sentences(spark: SparkSession, root: str) -> DataFrame:
    return rd.fact_sentences(_answers(spark, root))


def answer_number_claims(spark: SparkSession, root: str) -> DataFrame:
    a = _answers(spark, root)
    return a.select("answer_id", F.explode(fa.number_tokens(F.col("text"))).alias("t")).select(
        "answer_id", "t.position", "t.token", "t.number"
    )


def _checked(spark, root):
    return fa.answer_checks(_answers(spark, root)).filter(F.col("checkable"))


def unsupported_numbers(spark: SparkSession, root: str) -> DataFrame:
    return _checked(spark, root).select("answer_id", F.explode("unsupported_numbers").alias("t")).select(
        "answer_id", "t.position", "t.token", "t.number"
    )


def answer_claim_flags(spark: SparkSession, root: str) -> DataFrame:
    return _checked(spark, root).select("answer_id", "unsupported_currency", "unsupported_forecast", "unsupported_external_cause")


def unsupported_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _checked(spark, root).select("answer_id", "mentioned", "unsupported")


def unsupported_ranked_category(spark: SparkSession, root: str) -> DataFrame:
    return _checked(spark, root).select("answer_id", "superlative", F.col("category_flagged").alias("flagged"))


def unsupported_periods(spark: SparkSession, root: str) -> DataFrame:
    return _checked(spark, root).select("answer_id", "years", "unsupported_years", (F.size("unsupported_years") > 0).alias("flagged"))


def check_answer_faithfulness(spark: SparkSession, root: str) -> DataFrame:
    """Write one verdict per answer (rejected ones keep their reasons) and return them."""
    verdicts = fa.verdicts(_answers(spark, root))
    path = work_dir(spark, "answer_verdicts")
    verdicts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_answers(spark: SparkSession, root: str) -> DataFrame:
    """Write the published text of every answer; rejected texts are kept in a table of their own for review."""
    checked = fa.answer_checks(_answers(spark, root), keep=["text", "facts", "method", "mode", "language"])
    path = work_dir(spark, "published_answers")
    rd.published(checked).write.parquet(f"{path}/all")
    written = spark.read.parquet(f"{path}/all")
    written.where("faithfulness_status = 'failed_fallback'").select("answer_id", "rejected_text", "reasons").write.parquet(f"{path}/rejected")
    return written.drop("rejected_text")


def render_answers(spark: SparkSession, root: str) -> DataFrame:
    """Re-render every answer's facts in its mode and language and check the result."""
    answers = _answers(spark, root)
    questions = read_table(spark, root, "questions").dropDuplicates(["question_id"]).select("question_id", "text")
    limitations = F.when(F.col("currency").isNull() & F.exists("facts", lambda f: f["metric"].isin("revenue", "cost", "profit") & f["value"].isNotNull()), F.array(F.lit("currency_unknown"))).otherwise(F.array().cast("array<string>"))
    rendered = answers.join(questions.withColumnRenamed("text", "question_text"), "question_id", "left").select(
        "answer_id", "question_id", "mode", "language", "currency", "facts", "evidence_values",
        F.concat_ws(
            " ", F.when(q.forecast(F.col("question_text")), rd.FORECAST_DECLINED),
            rd.render(F.col("facts"), limitations, F.col("mode"), F.col("language")),
        ).alias("text"),
    )
    checked = fa.answer_checks(rendered)
    return rendered.join(checked.select("answer_id", "valid", "reasons"), "answer_id").select(
        "answer_id", "question_id", "mode", "language", "text", "valid", "reasons"
    )
