"""Column-expression helpers shared by the jobs. All are Spark built-ins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Compute ``df``'s columns once, below any later filter.

    Catalyst pushes a filter below a projection by substituting the
    projected expressions into the condition, so a filter on a column built
    from a JSON parse or a regular expression would evaluate that work twice
    (once to filter, once to project). Emitting each row through a one-row
    generator stops that: filters on generated columns stay above it, while
    unused columns are still pruned.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
