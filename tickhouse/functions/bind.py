"""Compute columns once, so later filters cannot duplicate them.

Catalyst pushes a filter below the projection that defines its columns by
substituting their expressions. For cheap expressions that is a win; for a
parse (split, regular expressions, casts) it means parsing every line once in
the filter and again in the projection. Producing the columns through a
one-row ``inline`` generator binds them: a filter on generator output stays
above the generator, and the whole chain still runs in one code-generated
stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(frame: DataFrame, **columns: Column) -> DataFrame:
    """``frame`` plus ``columns``, each evaluated exactly once per row."""
    fields = [expr.alias(name) for name, expr in columns.items()]
    return frame.select("*", F.inline(F.array(F.struct(*fields))))
