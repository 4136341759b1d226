"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it runs inside whole-stage code generation on the JVM.
"""

from pickwise.functions.ids import is_valid_model_id, parse_model_id
from pickwise.functions.text import first_token, java_double_text, space_tokens
from pickwise.functions.vectors import dot, is_valid_vector, vector_problem

__all__ = [
    "dot",
    "first_token",
    "is_valid_model_id",
    "is_valid_vector",
    "java_double_text",
    "parse_model_id",
    "space_tokens",
    "vector_problem",
]
