"""The stored-results map of a vertex table.

``comp`` maps an algorithm name to its fields, each a ``{type, value}`` pair of
strings, e.g. ``{"PageRank": {"result": {"type": "number", "value": "0.15"}}}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMP_TYPE = "map<string,map<string,struct<type:string,value:string>>>"

# Keys under which the graph jobs store their per-vertex results.
PAGERANK_KEY = "PageRank"
COMPONENTS_KEY = "ConnectedComponents"
TRIANGLES_KEY = "TriangleCount"
RESULT_FIELD = "result"


def result_entry(value: Column, value_type: str = "number", field: str = RESULT_FIELD) -> Column:
    """``{field: {type, value}}`` holding ``value`` as text.

    Large doubles must come as decimals, or they are written with an exponent.
    """
    return F.create_map(F.lit(field), F.struct(F.lit(value_type).alias("type"),
                                               value.cast("string").alias("value")))


def with_result(comp: Column, algorithm: str, entry: Column) -> Column:
    """``comp`` (null counts as empty) with ``algorithm`` set to ``entry``.

    Other algorithms' entries are kept; an old entry of ``algorithm`` is
    replaced (it is removed first, as map keys must stay unique).
    """
    base = F.coalesce(comp, F.create_map().cast(COMP_TYPE))
    kept = F.map_filter(base, lambda k, v: k != F.lit(algorithm))
    return F.map_concat(kept, F.create_map(F.lit(algorithm), entry))


def stored(comp: Column, algorithm: str, field: str) -> Column:
    """The ``{type, value}`` struct at ``comp[algorithm][field]``, null if absent."""
    return F.try_element_at(F.try_element_at(comp, F.lit(algorithm)), F.lit(field))
