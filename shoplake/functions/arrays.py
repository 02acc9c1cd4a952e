"""Array and struct expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def make_struct(*cols, names: list[str] | None = None) -> Column:
    """A struct of the given columns.

    Fields are named by ``names``; without names, fields take their column
    names, and positional (unnamed) fields are called ``_field_1``,
    ``_field_2``, ... as in ``SELECT AS STRUCT``.
    """
    if names is None:
        names = [c if isinstance(c, str) else f"_field_{i}" for i, c in enumerate(cols, start=1)]
    return F.struct(*[_col(c).alias(n) for c, n in zip(cols, names)])


def array_concat(*arrays) -> Column:
    """Concatenate arrays; a NULL argument gives NULL."""
    return F.concat(*[_col(a) for a in arrays])


def array_to_string(arr, sep: str, null_text: str | None = None) -> Column:
    """Join elements with ``sep``, writing ``null_text`` for NULL elements.

    Without ``null_text`` NULL elements are skipped.
    """
    if null_text is None:
        return F.array_join(_col(arr), sep)
    return F.array_join(_col(arr), sep, null_text)


def array_length(arr) -> Column:
    """Number of elements, NULL elements included; NULL for a NULL array."""
    return F.array_size(_col(arr))


def empty_array(element_type: str) -> Column:
    """A typed empty array literal."""
    return F.array().cast(f"array<{element_type}>")
