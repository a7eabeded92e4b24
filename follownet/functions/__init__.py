"""Column expressions shared by the operators."""
from follownet.functions.parsing import (
    is_decimal_token,
    line_tokens,
    strict_long,
    strip_blanks,
)

__all__ = ["strict_long", "strip_blanks", "line_tokens", "is_decimal_token"]
