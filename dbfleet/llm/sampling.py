"""Bounded samples of labelled texts, on which classifiers are trained."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class LabelledTexts:
    texts: pa.Array
    labels: np.ndarray
    shares: np.ndarray  # of labels 0 and 1 among all texts that can be sampled, one of each added


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, per_class: tuple[int, int],
                    max_bytes: int, text: str = "text") -> LabelledTexts:
    """Whole texts of each class in the order of their keys' hashes.

    At most ``per_class`` texts with labels 0 and 1 and ``max_bytes`` bytes, half for each
    class, reach the driver; a text that no longer fits is passed over.  A key with
    several labels counts with the largest; null labels don't count.  Of several texts with one
    key, any one may be taken.
    """
    marks = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("_label"))
    # Labels of other documents, such as held-out ones, count for nothing.
    sizes = docs.where(F.length(text) > 0).groupBy(key).agg(F.max(F.octet_length(text)).alias("_size")).join(marks, key)
    counts = dict(sizes.groupBy("_label").count().collect())
    order = [F.xxhash64(key), F.col(key)]
    chosen = [r for k in (0, 1)
              for r in _fitting(sizes.where(F.col("_label") == k).orderBy(*order).limit(per_class[k]).collect(), max_bytes // 2)]
    wanted = docs.sparkSession.createDataFrame(chosen, sizes.schema)
    found = (docs.where(F.length(text) > 0).join(F.broadcast(wanted), key)
             .where(F.octet_length(text) <= F.col("_size")).select(key, text, "_label").dropDuplicates([key]).toArrow())
    found = found.take(pa.compute.sort_indices(found, [(key, "ascending")]))
    return LabelledTexts(found[text].combine_chunks() if len(found) else pa.array([], pa.string()),
                         found["_label"].to_numpy().astype(np.int64),
                         np.array([counts.get(k, 0) + 1 for k in (0, 1)]) / (sum(counts.values()) + 2))


def _fitting(rows: list, room: int) -> list:
    out = []
    for row in rows:
        if row["_size"] <= room:
            room -= row["_size"]
            out.append(row)
    return out
