"""Column expressions shared by the operators: all built-in Spark functions, no UDFs."""

from rateflow.functions.columns import (
    GRADES,
    is_graded,
    md5_order_key,
    null_safe_rmse,
    utc_year,
)

__all__ = ["GRADES", "is_graded", "md5_order_key", "null_safe_rmse", "utc_year"]
