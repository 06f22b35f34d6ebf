"""Statistics over short fixed-length arrays, such as a product's recent weekly values."""

from pyspark.sql import Column
from pyspark.sql.functions import get, sort_array


def array_median(values: Column, size: int) -> Column:
    """Return the median of an array of ``size`` numbers, averaging the middle two for even sizes."""
    sorted_values = sort_array(values)
    return (get(sorted_values, (size - 1) // 2) + get(sorted_values, size // 2)) / 2
