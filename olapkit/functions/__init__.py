"""Column expressions built from Spark's own functions; none is a Python UDF."""
from olapkit.functions.collections import (array_at, map_value, recode,
                                           lookup_parallel_arrays)
from olapkit.functions.text import (collapse_whitespace, has_token,
                                    normalize_query_text, token_array)
from olapkit.functions.time import (parse_datetime_best_effort, time_bucket,
                                    to_yyyymm)

__all__ = [
    
    "array_at", "map_value", "recode", "lookup_parallel_arrays",
    "collapse_whitespace", "has_token", "normalize_query_text", "token_array",
    "parse_datetime_best_effort", "time_bucket", "to_yyyymm",
]
