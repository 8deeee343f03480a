"""Helpers for calling a user-supplied LLM. Batch calls for a question log run on the executors.

A model is any picklable function that maps a prompt to a reply, so the library needs no API client or key.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, lit, pandas_udf

from settlebook.assistant.desk import preview
from settlebook.operators.joins import lookup
from settlebook.sources.scratch import stage

Model = Callable[[str], str]

_SQL_PROMPT = """Reply with a single Spark SQL SELECT statement, without WITH, comments or any other text.
Use the KPI tables, which are in US dollars, where they suffice. All other amounts are in each trade's currency.

%s

Question: %s"""

_SUMMARY_PROMPT = """In a few sentences, tell an operations manager what this result shows and what to do about it.

Question: %s
Result: %s It begins:
%s"""


def generate_commentary(result: DataFrame, question: str, model: Model) -> str:
    """Generate model commentary on a result. The entire result must be small enough to fit in the prompt."""
    row_count = result.count()
    lines = [line for _, line in sorted(preview(result, row_count).collect())]
    return model(_SUMMARY_PROMPT % (question, f"{row_count} rows.", "\n".join(lines)))


def with_model_replies(
    questions: DataFrame, model: Model, schema_description: str
) -> DataFrame:
    """Set ``reply`` to the model-generated SQL for each ``question``."""
    prompt = format_string(_SQL_PROMPT, lit(schema_description), "question")
    return _with_completions(questions, questions, ["question"], prompt, model, "reply")


def with_model_summaries(answers: DataFrame, model: Model) -> DataFrame:
    """Add model-generated ``commentary`` for each answer with a non-empty result."""
    input_cols = ["question", "summary", "preview"]
    prompt = format_string(_SUMMARY_PROMPT, *input_cols)
    return _with_completions(
        answers, answers.where("row_count > 0"), input_cols, prompt, model, "commentary"
    )


def _with_completions(
    df: DataFrame,
    prompt_rows: DataFrame,
    input_cols: list[str],
    prompt: Column,
    model: Model,
    output_col: str,
) -> DataFrame:
    """Generate completions for ``prompt_rows`` and left-join them to ``df`` as ``output_col``.

    Model calls are slow and cost money, so prompts are deduplicated and the completions are materialised.
    """

    @pandas_udf("string")
    def complete(prompts: pd.Series) -> pd.Series:
        return prompts.map(model)

    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    distinct_inputs = (
        prompt_rows.select(input_cols).distinct().repartition(num_partitions)
    )
    completions = stage(distinct_inputs.withColumn(output_col, complete(prompt)))
    return lookup(df.drop(output_col), completions, input_cols, "left").select(
        *df.drop(output_col).columns, output_col
    )
