"""Column expressions used across the operators."""

from starloader.functions.compare import changed_null_safe, changed_strict
from starloader.functions.dates import age_years, date_key, date_from_key, month_start

__all__ = [
    "age_years", "changed_null_safe", "changed_strict", "date_from_key", "date_key",
    "month_start",
    
]
