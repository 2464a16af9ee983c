"""DataFrame -> DataFrame operators shared by every model."""

from starloom.operators.columns import snake_case_columns, to_snake_case
from starloom.operators.rows import complete_orders, require_keys, stamp_batch, stamp_dimension
from starloom.operators.latest import latest_per_key, upsert_latest
from starloom.operators.changes import consecutive_changes

__all__ = [
    "snake_case_columns", "to_snake_case", "complete_orders", "require_keys",
    "stamp_batch", "stamp_dimension", "latest_per_key", "upsert_latest",
    "consecutive_changes",
    
]
