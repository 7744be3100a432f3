"""Training data sampling and score reporting for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.llm.corpus import text_or_empty

FOLDS = 5


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% test split. Null ids are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(0)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    balanced: bool = False,
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` labelled documents that are not held out.

    Sampling orders by a hash of the id, so it is deterministic. With ``balanced``, each class gets
    up to half of the rows. Sampling shuffles only ids; the texts are fetched in a single scan.

    Labels other than 0 and 1, labels with no matching document and ids with conflicting labels are
    dropped. Rows are deduplicated, and an id with several texts keeps the one that sorts first.
    """
    valid = (
        labels.where(~held_out())
        .select("doc_id", F.col(label_column).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )

    def sample_rows(df: DataFrame, num_rows: int) -> DataFrame:
        return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(num_rows)

    if balanced:
        negative, positive = (
            sample_rows(valid.where(valid.label == y), max_rows // 2) for y in (0, 1)
        )
        sampled = negative.unionByName(positive)
    else:
        sampled = sample_rows(valid, max_rows)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")).drop("doc_id")
    )


def score_report(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return each row's ``doc_id``, ``held_out``, ``score`` and thresholded ``predicted`` label."""
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
