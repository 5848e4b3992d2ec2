"""Predictions for every stretch of time by a model fitted only on what was known before it."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import series_window
from tidemark.session import stored


def predict_ahead(rows: DataFrame, estimator: Estimator, read: Column, series: list[str], label: str, folds: int = 5,
                  save: str | None = None) -> DataFrame:
    """Every row's ``series`` and ``ts`` with ``ahead``: what ``read`` takes from the output of a model fitted earlier.

    ``rows`` has ``features`` and a label that the next row of its series decides.  Time is cut into ``folds`` + 1 parts of
    about as many rows.  Each part but the first is scored by a model of all
    rows whose label was known when it began, whatever their series; in the first part ``ahead`` is
    null.  Models are saved under ``save``, if given, one folder per part.
    """
    known = F.lead("ts").over(series_window(series))
    kept = stored(rows.select(*series, "ts", known.alias("known_at"), "features", label), "ahead-rows")
    moment = F.unix_micros(F.col("ts").cast("timestamp"))
    cuts = kept.select(F.percentile_approx(moment, [i / (folds + 1) for i in range(1, folds + 1)], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    end = F.unix_micros(F.col("known_at").cast("timestamp"))
    parts = [kept.filter(moment <= cuts[0]) if cuts else kept]
    parts = [parts[0].select(*series, "ts", F.lit(None).cast("double").alias("ahead"))]
    for i, cut in enumerate(cuts):
        later = kept.filter((moment > cut) & (moment <= cuts[i + 1] if i + 1 < len(cuts) else F.lit(True)))
        train = kept.filter((end <= cut) & F.col(label).isNotNull())
        if train.isEmpty():
            parts.append(later.select(*series, "ts", F.lit(None).cast("double").alias("ahead")))
            continue
        model = estimator.fit(train)
        if save:
            model.write().overwrite().save(f"{save}/part={i + 1}")
        parts.append(model.transform(later).select(*series, "ts", read.cast("double").alias("ahead")))
    return reduce(DataFrame.union, parts)
