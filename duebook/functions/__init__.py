"""Column expressions shared by the operators (all JVM-side built-ins)."""

from duebook.functions.columns import (
    floor_at_one,
    money_text,
    na_text,
    round_money,
    safe_ratio,
    scalar_columns,
)

__all__ = ["floor_at_one", "money_text", "na_text", "round_money", "safe_ratio", "scalar_columns"]
