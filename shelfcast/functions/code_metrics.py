"""Scores of generated code and of agent runs, as column expressions.

Matching is case-sensitive, a line is a piece of the text split on newline, a
non-blank line has a character other than white space, and a comment line
starts with ``#`` after leading white space. Null or empty code scores 0 and
has tier ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model names by tier, checked from the most complex tier down.
MODEL_TIERS = [
    ("complex", ["XGBoost", "LightGBM", "CatBoost", "Neural", "LSTM", "Transformer"]),
    ("medium", ["RandomForest", "GradientBoosting", "SVM", "KNN"]),
    ("simple", ["LinearRegression", "LogisticRegression", "DecisionTree"]),
]
# Control-flow keywords counted by the complexity score.
CONTROL_KEYWORDS = ["if", "elif", "else", "for", "while", "try", "except"]
# Libraries whose names add to the quality score.
COMMON_LIBRARIES = ["pandas", "numpy", "sklearn"]

# Efficiency is 0 at or beyond these.
TIME_BUDGET_S = 300.0
CALL_BUDGET = 10.0


def _has_code(code: Column) -> Column:
    return code.isNotNull() & (F.length(code) > 0)


def non_blank_lines(code: Column) -> Column:
    return F.size(F.filter(F.split(code, "\n", -1), lambda ln: ln.rlike(r"\S")))


def comment_lines(code: Column) -> Column:
    return F.size(F.filter(F.split(code, "\n", -1), lambda ln: ln.rlike(r"^\s*#")))


def quality_score(code: Column) -> Column:
    """50, +10 for 50 to 500 non-blank lines, +15/+8 for comments, +10 error handling,
    +5 output, +10 functions, +3 per common library; at most 100."""
    nb = non_blank_lines(code)
    cm = comment_lines(code)
    score = (
        F.lit(50.0)
        + F.when(nb.between(50, 500), 10.0).otherwise(0.0)
        + F.when(cm >= 5, 15.0).when(cm >= 2, 8.0).otherwise(0.0)
        + F.when(code.contains("try:") | code.contains("except"), 10.0).otherwise(0.0)
        + F.when(code.contains("print(") | code.contains("logger"), 5.0).otherwise(0.0)
        + F.when(code.contains("def "), 10.0).otherwise(0.0)
        + F.least(
            F.lit(10.0),
            sum(F.when(code.contains(lib), 3.0).otherwise(0.0) for lib in COMMON_LIBRARIES),
        )
    )
    return F.when(_has_code(code), F.least(F.lit(100.0), score)).otherwise(F.lit(0.0))


def complexity_score(code: Column) -> Column:
    """1 plus the non-overlapping counts of `` kw `` and ``\\nkw `` for each control keyword."""
    total = F.lit(1.0)
    for kw in CONTROL_KEYWORDS:
        total = total + F.regexp_count(code, F.lit(f" {kw} ")) + F.regexp_count(code, F.lit(f"\n{kw} "))
    return F.when(_has_code(code), total.cast("double")).otherwise(F.lit(0.0))


def comments_ratio(code: Column) -> Column:
    """Comment lines over non-blank lines, 0 with none."""
    nb = non_blank_lines(code)
    ratio = F.when(nb > 0, comment_lines(code) / nb).otherwise(F.lit(0.0))
    return F.when(_has_code(code), ratio).otherwise(F.lit(0.0))


def model_tier(code: Column) -> Column:
    tier = F.lit("unknown")
    for name, models in reversed(MODEL_TIERS):
        hit = F.lit(False)
        for m in models:
            hit = hit | code.contains(m)
        tier = F.when(hit, F.lit(name)).otherwise(tier)
    return F.when(_has_code(code), tier).otherwise(F.lit("unknown"))


def _count(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0)).cast("double")


def _non_empty(text: Column) -> Column:
    return text.isNotNull() & (F.length(text) > 0)


def autonomy_score(error_message: Column, submission_path: Column, llm_calls: Column) -> Column:
    """100, -30 with an error message, -40 without a submission path, -10 above 10 model calls."""
    score = (
        F.lit(100.0)
        - F.when(_non_empty(error_message), 30.0).otherwise(0.0)
        - F.when(_non_empty(submission_path), 0.0).otherwise(40.0)
        - F.when(llm_calls > 10, 10.0).otherwise(0.0)
    )
    return F.greatest(F.lit(0.0), score)


def explainability_score(thoughts: Column, actions: Column, observations: Column, ratio: Column) -> Column:
    """min(40, 10 x thoughts) + min(20, 5 x actions) + min(20, 5 x observations) + 20 x comment ratio."""
    score = (
        F.least(F.lit(40.0), _count(thoughts) * 10)
        + F.least(F.lit(20.0), _count(actions) * 5)
        + F.least(F.lit(20.0), _count(observations) * 5)
        + ratio * 100 * 0.2
    )
    return F.least(F.lit(100.0), score)


def efficiency_score(total_time: Column, llm_calls: Column) -> Column:
    """Mean of the time and call scores, each falling linearly to 0 at its budget."""
    t = F.greatest(F.lit(0.0), F.lit(100.0) - total_time / TIME_BUDGET_S * 100)
    c = F.greatest(F.lit(0.0), F.lit(100.0) - llm_calls.cast("double") / CALL_BUDGET * 100)
    return (t + c) / 2


def overall_score(success: Column, valid: Column, total_time: Column, llm_calls: Column,
                  quality: Column, autonomy: Column, explainability: Column) -> Column:
    """0.30 x success + 0.25 x efficiency + 0.25 x quality + 0.10 x autonomy + 0.10 x explainability."""
    s = F.when(F.coalesce(success & valid, F.lit(False)), 100.0).otherwise(0.0)
    return (
        F.lit(0.0)
        + s * 0.30
        + efficiency_score(total_time, llm_calls) * 0.25
        + quality * 0.25
        + autonomy * 0.10
        + explainability * 0.10
    )
