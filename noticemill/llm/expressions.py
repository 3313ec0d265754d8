"""Small building blocks for column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    floor,
    get,
    lit,
    log2,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    split,
    transform,
    xxhash64,
    zeroifnull,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it.

    The optimiser may inline a named column into a lambda, which then recomputes it for every array
    element. Binding the value to a lambda argument prevents this.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def constant_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal, sending all values in one JVM call. Values cannot contain commas."""
    joined = ",".join(map(str, values))
    return (split(lit(joined), ",") if joined else F.array()).cast(
        f"array<{element_type}>"
    )


def hex_hash(*values: Column | str) -> Column:
    """Return a 64-bit hash as 16 hexadecimal digits."""
    return lpad(F.hex(xxhash64(*values)), 16, "0")


def uniform_hash(*values: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums, doubling the stride each step to avoid quadratic cost."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    def steps(array: Column) -> Column:
        return sequence(lit(0), floor(log2(size(array) + 1)))

    return let(numbers, lambda array: aggregate(steps(array), array, add_shifted))


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
