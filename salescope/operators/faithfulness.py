"""Checking written answers against the facts they claim to rest on.

Every check is a row-local expression over one answer: its text, its facts
array and its evidence values. Numbers are extracted with
``regexp_extract_all`` and compared with the allowed values with
``exists``, so no join or shuffle is needed however many answers there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.formatting import display, is_finite, parse_display
from salescope.functions.text import casefold, has_word, is_blank

MAX_ANSWER_CHARS = 8000
NUMBER_PATTERN = r"(?U)(?<![A-Za-z])[-+]?[0-9][0-9,]*(?:\.[0-9]+)?\s*(?:%|[KMBTkmbt])?"
YEAR_PATTERN = r"(?U)(?<!\w)((?:19|20)[0-9]{2})(?!\w)"
CURRENCY_SYMBOLS = "[$₹€£]"
CURRENCY_CODES = ["USD", "INR", "EUR", "GBP"]
FORECAST_TERMS = ["will", "forecast", "predict", "next year", "next quarter", "expected to", "projected"]
EXTERNAL_CAUSE_TERMS = [
    "competitor", "competitors", "customer", "customers", "preferred", "customer preference",
    "marketing campaign", "macroeconomic", "economy", "supplier problem", "employee performance",
]
METRIC_TERMS = ["revenue", "cost", "profit", "margin", "units", "orders"]
SUPERLATIVES = ["highest", "lowest", "top", "bottom", "most", "least"]


def checkable(text: Column) -> Column:
    """Text with a non-space character and at most 8,000 characters."""
    return ~is_blank(text) & (F.length(text) <= MAX_ANSWER_CHARS)


def number_tokens(text: Column) -> Column:
    """Array of (position, token, number) for every number stated in the text."""
    matches = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(NUMBER_PATTERN), 0)
    trimmed = F.transform(matches, lambda m: F.regexp_replace(m, r"(?U)\s+$", ""))
    return F.transform(
        trimmed,
        lambda m, i: F.struct((i + 1).cast("int").alias("position"), m.alias("token"), parse_display(m).alias("number")),
    )


def _round2(x: Column) -> Column:
    return parse_display(F.format_number(x, 2))


def allowed_numbers(facts: Column, evidence: Column) -> Column:
    """Every value a faithful answer may state, as displayed or rounded."""

    def from_fact(f):
        v, p = f["value"], f["percentage"]
        money = is_finite(v) & ~F.coalesce(f["metric"] == "margin", F.lit(False))
        return F.array(
            v, F.abs(v), _round2(v), _round2(F.abs(v)),
            F.when(money, parse_display(display(v, F.lit(False)))),
            F.when(money, parse_display(display(v, F.lit(False), compact_form=False))),
            p, F.abs(p), _round2(p), _round2(F.abs(p)),
        )

    from_facts = F.flatten(F.transform(F.coalesce(facts, F.array()), from_fact))
    from_evidence = F.flatten(F.transform(F.coalesce(evidence, F.array().cast("array<double>")), lambda e: F.array(e, _round2(e))))
    return F.filter(F.concat(from_facts, from_evidence), lambda a: is_finite(a))


def unsupported_tokens(tokens: Column, allowed: Column) -> Column:
    """Tokens whose number no allowed value comes near."""

    def supported(t, values):
        return F.exists(values, lambda a: F.abs(t["number"] - a) <= F.greatest(F.lit(0.011), F.lit(0.0006) * F.abs(a)))

    # The allowed values are bound to a variable, so that they are built once for each answer, not for each token.
    answer = F.array(F.struct(tokens.alias("tokens"), allowed.alias("allowed")))
    return F.transform(
        answer, lambda x: F.filter(x["tokens"], lambda t: ~F.coalesce(supported(t, x["allowed"]), F.lit(False)))
    )[0]


def claim_flags(text: Column, currency: Column) -> tuple[Column, Column, Column]:
    has_currency = F.coalesce(text.rlike(CURRENCY_SYMBOLS), F.lit(False)) | has_word(text, CURRENCY_CODES)
    return (
        currency.isNull() & has_currency,
        has_word(text, FORECAST_TERMS),
        has_word(text, EXTERNAL_CAUSE_TERMS),
    )


def metric_mentions(text: Column, facts: Column) -> tuple[Column, Column]:
    mentioned = F.array_compact(F.array(*[F.when(has_word(text, [m]), F.lit(m)) for m in METRIC_TERMS]))
    covered = F.transform(F.coalesce(facts, F.array()), lambda f: f["metric"])
    unsupported = F.filter(mentioned, lambda m: ~F.coalesce(F.array_contains(covered, m), F.lit(False)))
    return mentioned, unsupported


def ranked_category(text: Column, facts: Column) -> tuple[Column, Column]:
    superlative = has_word(text, SUPERLATIVES)
    labels = F.filter(
        F.transform(F.coalesce(facts, F.array()), lambda f: casefold(f["dimension_value"])),
        lambda lab: lab.isNotNull() & (lab != ""),
    )
    folded = casefold(text)
    named = F.exists(labels, lambda lab: F.instr(folded, lab) > 0)
    return superlative, superlative & (F.size(labels) > 0) & ~named


def period_years(text: Column, facts: Column) -> tuple[Column, Column]:
    years = F.array_sort(F.array_distinct(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(YEAR_PATTERN), 1)))
    periods = F.filter(F.transform(F.coalesce(facts, F.array()), lambda f: f["period"]), lambda p: p.isNotNull() & (p != ""))
    unsupported = F.filter(years, lambda y: ~F.exists(periods, lambda p: F.instr(p, y) > 0))
    return years, unsupported


def answer_checks(answers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """All faithfulness signals per answer, plus the ordered verdict reasons and the columns in ``keep``."""
    text, facts = F.col("text"), F.col("facts")
    tokens = number_tokens(text)
    allowed = allowed_numbers(facts, F.col("evidence_values"))
    currency_flag, forecast_flag, cause_flag = claim_flags(text, F.col("currency"))
    mentioned, unsupported_metrics = metric_mentions(text, facts)
    superlative, category_flag = ranked_category(text, facts)
    years, unsupported_years = period_years(text, facts)
    checked = answers.select(
        "answer_id",
        "question_id",
        *keep,
        checkable(text).alias("checkable"),
        tokens.alias("tokens"),
        unsupported_tokens(tokens, allowed).alias("unsupported_numbers"),
        currency_flag.alias("unsupported_currency"),
        forecast_flag.alias("unsupported_forecast"),
        cause_flag.alias("unsupported_external_cause"),
        mentioned.alias("mentioned"),
        unsupported_metrics.alias("unsupported"),
        superlative.alias("superlative"),
        category_flag.alias("category_flagged"),
        years.alias("years"),
        unsupported_years.alias("unsupported_years"),
    )
    reasons = F.array_distinct(
        F.array_compact(
            F.concat(
                F.array(
                    F.when(F.col("unsupported_currency"), F.lit("unsupported_currency")),
                    F.when(F.col("unsupported_forecast"), F.lit("unsupported_forecast")),
                    F.when(F.col("unsupported_external_cause"), F.lit("unsupported_external_cause")),
                    F.when(F.size("unsupported") > 0, F.lit("unsupported_metric")),
                ),
                F.transform("unsupported_numbers", lambda t: F.concat(F.lit("unsupported_number:"), t["token"])),
                F.array(
                    F.when(F.col("category_flagged"), F.lit("unsupported_ranked_category")),
                    F.when(F.size("unsupported_years") > 0, F.lit("unsupported_period")),
                ),
            )
        )
    )
    verdict = F.when(F.col("checkable"), reasons).otherwise(F.array(F.lit("invalid_text")))
    return checked.withColumn("reasons", verdict).withColumn("valid", F.size("reasons") == 0)


def verdicts(answers: DataFrame) -> DataFrame:
    return answer_checks(answers).select("answer_id", "valid", "reasons")
