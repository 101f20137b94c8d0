"""Label dictionary lookups as literal-map expressions.

A dictionary is the ordered list of raw label strings; a label's position is
its class index.  Lookups compare exact strings (no trimming, case folding
or number parsing); null and unseen labels encode to -1, and -1 decodes to
null.  The literals are bounded by the dictionary size, which is checked
where the dictionary is fitted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_label(label: Column | str, labels: list[str]) -> Column:
    """Class index of a raw label, -1 when null or not in the dictionary."""
    if not labels:
        return F.lit(-1)
    mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
    return F.coalesce(F.try_element_at(mapping, _col(label).cast("string")), F.lit(-1)).cast("int")


def decode_label(index: Column | str, labels: list[str]) -> Column:
    """Raw label at a class index, null for -1 or any index outside the dictionary."""
    idx = _col(index)
    if not labels:
        return F.lit(None).cast("string")
    arr = F.array(*[F.lit(x) for x in labels])
    return F.when((idx >= 0) & (idx < len(labels)), F.element_at(arr, (idx + 1).cast("int")))


def display_name(label: Column | str, names: dict[str, str]) -> Column:
    """Display name of a raw label from a label-to-name map, null when absent."""
    if not names:
        return F.lit(None).cast("string")
    mapping = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, _col(label))
