"""A bounded, repeatable sample of labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, usable: Column, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(text, label)`` of up to ``most`` labelled documents, chosen by a hash of their ids.

    ``usable`` is a condition on the label rows. Labels other than 0 and 1 and
    ids with two different labels are left out.
    """
    rows = (labels.where(usable & F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
            .groupBy(F.col(doc_id).alias("_id")).agg(F.min(label).alias("label"), F.max(label).alias("_most"))
            .where("label = _most").select("_id", "label").orderBy(F.xxhash64("_id"), "_id").limit(most))
    return docs.join(F.broadcast(rows), F.col(doc_id) == F.col("_id")).select(F.col(text).alias("text"), "label")
