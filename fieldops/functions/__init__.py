"""Column expressions and staged parsers that clean raw form answers.

Everything is built from Spark SQL functions, so cleaning a table stays a shuffle-free chain
of projections inside whole-stage code generation (higher-order array functions run in the
JVM too). Nothing fails on malformed text: invalid input gives null or the documented default.
"""

from fieldops.functions.parsing import WHITESPACE, multiselect_labels, python_title, split_words, utc_date

__all__ = ["WHITESPACE", "multiselect_labels", "python_title", "split_words", "utc_date"]
