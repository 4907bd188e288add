"""Labels that classifiers contradict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelab.operators.manifest import LABEL_NAMES

#: Probabilities closer than this count as equal.
EQUAL_WITHIN = 1e-9


def suspect_labels(records: DataFrame, scored: DataFrame) -> DataFrame:
    """Photos and labels where another class has a greater mean probability over all scorings, by ``margin``.

    Repeated records are counted and repeated scorings are not.  Of equally
    likely classes the first is suggested.  Labels outside the five classes
    and photos without scores give no rows.
    """
    labelled = records.where(F.col("label").isin(*LABEL_NAMES)).groupBy("photo_id", "label").agg(F.count(F.lit(1)).alias("n_records"))
    means = F.array(*[F.avg(F.exp(F.get("scores", F.lit(i)))) for i in range(len(LABEL_NAMES))])
    judged = scored.where("scores is not null").dropDuplicates().groupBy("photo_id").agg(F.count(F.lit(1)).alias("n_scored"), means.alias("means"))
    names, greatest = F.array(*[F.lit(name) for name in LABEL_NAMES]), F.array_max("means")
    likeliest = F.array_position(F.transform("means", lambda mean: greatest - mean <= EQUAL_WITHIN), True)
    own = F.get("means", (F.array_position(names, F.col("label")) - 1).cast("int"))
    return labelled.join(judged, "photo_id").select(
        "photo_id", "label", F.get(names, (likeliest - 1).cast("int")).alias("suggested"), "n_records", "n_scored", (greatest - own).alias("margin"),
    ).where(F.col("margin") > EQUAL_WITHIN)
