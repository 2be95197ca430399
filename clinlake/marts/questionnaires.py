"""Reports on health questionnaires."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lower,
    posexplode,
    transform,
    trim,
    try_variant_get,
    when,
)
from pyspark.sql.types import MapType, StringType, VariantType

from clinlake.functions.clinical import is_completed
from clinlake.functions.dates import all_dates_on_or_before, days_between, month
from clinlake.functions.formats import parse_json_object
from clinlake.operators.skew import HotKeys, salted_join, with_group_totals
from clinlake.sinks.scratch import materialize


def completion_summary(
    surveys: DataFrame,
    employees: DataFrame,
    run_date: dt.date,
    hot_employees: HotKeys | None = None,
) -> DataFrame:
    """Compute the completion rate and mean days to complete per questionnaire, order month and state.

    A completion dated before its order or after the run date counts as completed, but is excluded from the mean.
    """
    employee_states = employees.select("emp_id", "statecode")
    surveys_with_state = salted_join(
        surveys,
        employee_states,
        ["emp_id"],
        "inner",
        hot=hot_employees,
        spread_by=["survey_id"],
    )
    has_valid_dates = (
        col("completion_date") >= col("order_date")
    ) & all_dates_on_or_before(["completion_date"], run_date)
    duration = when(
        is_completed() & has_valid_dates, days_between("order_date", "completion_date")
    )
    return surveys_with_state.groupBy(
        "survey_name", month("order_date").alias("order_month"), "statecode"
    ).agg(
        count("*").alias("surveys"),
        count_if(is_completed()).alias("completed_surveys"),
        (count_if(is_completed()) / count("*")).alias("completion_rate"),
        avg(duration).alias("avg_days_to_complete"),
    )


def answer_counts(surveys: DataFrame) -> DataFrame:
    """Count the respondents who gave each answer and compute their share of the question's respondents.

    ``answers_raw`` is a JSON object mapping each question to one answer or an array; other input is skipped.
    """
    answers_by_question = parse_json_object(
        col("answers_raw"), MapType(StringType(), VariantType())
    )
    answer_array = try_variant_get("given", "$", "array<string>")
    single_answer = try_variant_get("given", "$", "string")
    cleaned = transform(
        coalesce(answer_array, array(single_answer)), lambda answer: lower(trim(answer))
    )
    answers = array_distinct(F.filter(cleaned, lambda answer: answer != ""))
    counts = (
        surveys.select(
            "survey_name", explode(answers_by_question).alias("question", "given")
        )
        .select(
            "survey_name", "question", posexplode(answers).alias("position", "answer")
        )
        .groupBy("survey_name", "question", "answer")
        # Counting answers at position 0 counts each respondent exactly once per question.
        .agg(
            count("*").alias("surveys"), count_if(col("position") == 0).alias("firsts")
        )
    )
    # Groups may be skewed: a free-text question can have as many distinct answers as respondents.
    counts = with_group_totals(
        materialize(counts, "answers"),
        ["survey_name", "question"],
        respondents=F.sum("firsts"),
    )
    share = (col("surveys") / col("respondents")).alias("answer_share")
    return counts.select("survey_name", "question", "answer", "surveys", share)
