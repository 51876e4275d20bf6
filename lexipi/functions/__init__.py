"""Column expressions shared by the operators: tokens, Halton points, circles, ratios."""
from lexipi.functions.geometry import inside_circle, squared_distance
from lexipi.functions.tokens import STOP_LIST_PATTERN, TOKEN_PATTERN, split_stop_config, token_array

__all__ = [
    "STOP_LIST_PATTERN",
    "TOKEN_PATTERN",
    "inside_circle",
    "split_stop_config",
    "squared_distance",
    "token_array",
]
