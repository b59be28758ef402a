"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from spendscope.functions.arith import (
    clip,
    exact_mean,
    exact_sum,
    flag,
    half_even,
    half_even_quotient,
    scaled,
)
from spendscope.functions.text import normalise_text, parse_billing_date

__all__ = [
    "clip",
    "exact_mean",
    "exact_sum",
    "flag",
    "half_even",
    "half_even_quotient",
    "normalise_text",
    "parse_billing_date",
    "scaled",
]
