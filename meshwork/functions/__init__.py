"""Column expressions and per-row helpers shared by the operators."""
from meshwork.functions.geometry import euclidean, nearest_centre, squared_distance

__all__ = [
    "euclidean",
    "nearest_centre",
    "squared_distance",
]
