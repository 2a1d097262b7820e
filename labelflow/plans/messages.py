"""Batch views of the message log: quarantined lines and parsed examples.

Both read the train and test topics, count a repeated (topic, partition, offset) once,
and apply the same line rules as the streaming triage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelflow.operators.lines import parse_examples, rejected_lines
from labelflow.session import read_table

EXAMPLE_TOPICS = ["train", "test"]


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid example lines with the first failing rule."""
    return rejected_lines(read_table(spark, tables_dir, "grade_messages"), EXAMPLE_TOPICS)


def parse_labeled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid example lines as labelled, unscaled feature vectors."""
    return parse_examples(read_table(spark, tables_dir, "grade_messages"), EXAMPLE_TOPICS)


# Reference SQL (DuckDB): each deduplicated train/test message with its tokens and first failing rule.
_CHECKED_SQL = r"""
WITH msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
  FROM grade_messages WHERE topic IN ('train', 'test')
), tok AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE string_split_regex(rtrim(value, ' '), ' +') END AS t FROM msg
), feat AS (
  SELECT *, list_transform(t[2:], lambda x: x) AS f FROM tok
), checked AS (
  SELECT topic, "partition", "offset", value, t, f,
    CASE
      WHEN value IS NULL OR regexp_full_match(value, ' *') THEN 'empty'
      WHEN len(t) <> 10 THEN 'arity'
      WHEN NOT list_bool_and(list_transform(f, lambda x: strpos(x, ':') > 0
             AND regexp_full_match(split_part(x, ':', 1), '[+-]?[0-9]+'))) THEN 'index'
      WHEN NOT (regexp_full_match(t[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(t[1] AS DOUBLE))
                AND list_bool_and(list_transform(f, lambda x:
                      regexp_full_match(x[strpos(x, ':') + 1:], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(x[strpos(x, ':') + 1:] AS DOUBLE))))) THEN 'number'
    END AS reason
  FROM feat
)
"""

# Reference SQL (DuckDB) for the quarantined lines.
MESSAGE_REJECTS_SQL = _CHECKED_SQL + """
SELECT topic, "partition", "offset", value, reason FROM checked WHERE reason IS NOT NULL
"""

# Reference SQL (DuckDB) for the parsed examples.
PARSE_LABELED_LINES_SQL = _CHECKED_SQL + """
SELECT topic, "partition", "offset", t[1]::DOUBLE AS label,
       list_transform(f, lambda x: x[strpos(x, ':') + 1:]::DOUBLE) AS features
FROM checked WHERE reason IS NULL
"""
