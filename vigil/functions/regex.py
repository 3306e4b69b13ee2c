"""Multi-group regular-expression extraction in one pass.

``regexp_extract`` re-runs its pattern for every group it returns. Rewriting
the whole text to the captured groups joined by a separator, then splitting,
evaluates the pattern once per row however many groups are needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEP = "\u0001"


def search_groups(col: Column, pattern: str, groups: int, anchored: bool = False) -> Column:
    """Groups 1..``groups`` of the first match of ``pattern`` as an array.

    ``pattern`` may start with inline flags such as ``(?Ud)``. Unless
    ``anchored``, the match may start anywhere, like a regex search. The
    caller guards rows that do not match (the result is then meaningless).
    The last group keeps any separator characters it contains.
    """
    flags = ""
    body = pattern
    if body.startswith("(?"):
        end = body.index(")")
        flags, body = body[: end + 1], body[end + 1:]
    whole = f"{flags}{body}" if anchored else f"{flags}^.*?(?:{body}).*$"
    replacement = _SEP.join(f"${i}" for i in range(1, groups + 1))
    return F.split(F.regexp_replace(col, whole, replacement), _SEP, groups)
