"""Scores texts for quality by a short list of weighted rules over their statistics.

Small trees are grown on labelled texts, each path in them becomes a rule such as "few distinct words
and long lines", and a logistic model with a lasso penalty keeps the rules that tell something.  The
result is one Spark expression, so scoring a corpus needs no model and no Python at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .base import stored

#: At most so many labelled rows are learnt from; they are chosen by a hash of their id.
TRAINING_ROWS = 20_000
TREES = 24
DEPTH = 3
LASSO = 0.002
STEPS = 50

#: Statistics of a text ``t``, as SQL.  Shares are of characters or of words.
STATISTICS = {
    "words": "n_words",
    "word_length": "n_chars / n_words",
    "distinct_words": "n_distinct / n_words",
    "distinct_for_length": "n_distinct / sqrt(n_words)",
    "capitals": r"regexp_count(t, '\\p{Lu}') / n_chars",
    "stops": r"regexp_count(t, '[.,;:?]') / n_words",
    "marks": r"regexp_count(t, '[^\\p{L}\\p{M}\\p{N}\\s.,;:?]') / n_words",
    "words_per_line": r"n_words / (1 + length(t) - length(replace(t, '\n', '')))",
}


@dataclass
class QualityModel:
    """``rules`` are SQL conditions over the statistics, each with its weight."""

    rules: list[tuple[str, float]]
    intercept: float

    def expression(self) -> str:
        terms = "".join(f" + CASE WHEN {rule} THEN {weight!r}D ELSE 0D END" for rule, weight in self.rules)
        return f"1D / (1D + exp(-({self.intercept!r}D{terms})))"


def with_statistics(texts: DataFrame) -> DataFrame:
    """The STATISTICS of column ``text`` beside the other columns.

    A null text counts as empty; an empty one has statistics too, as if it had one word of no length.
    """
    others = [c for c in texts.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    # One-element explodes keep Spark from taking a text apart again for each statistic that needs its words.
    words = F.struct(text.alias("t"), F.array_remove(F.split(text, r"\s+"), "").alias("w"))
    split = texts.select(*others, F.explode(F.array(words)).alias("s")).select(*others, "s.*")
    least_one = lambda n: F.greatest(n, F.lit(1))
    sized = split.withColumns({
        "n_chars": least_one(F.length("t")), "n_words": least_one(F.size("w")), "n_distinct": least_one(F.size(F.array_distinct("w")))})
    statistics = F.struct(*[F.expr(sql).cast("double").alias(name) for name, sql in STATISTICS.items()])
    return sized.select(*others, F.explode(F.array(statistics)).alias("s")).select(*others, "s.*")


def held_out(doc_id: Column | str) -> Column:
    """Every third row by a checksum of its id; such rows are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def _paths(node, above: tuple = ()) -> list[tuple]:
    """The conditions that lead to each node below the root of a tree: (feature, is it above, threshold)."""
    found = [above] if above else []
    if node.subtreeDepth() > 0:
        split = node.split()
        for child, side in ((node.leftChild(), False), (node.rightChild(), True)):
            found += _paths(child, (*above, (split.featureIndex(), side, split.threshold())))
    return found


def _rule(path: tuple) -> str:
    """A path as SQL; of several conditions on one side of a statistic only the tightest is written."""
    tightest: dict[tuple[int, bool], float] = {}
    for feature, side, value in path:
        known = tightest.get((feature, side), value)
        tightest[feature, side] = max(known, value) if side else min(known, value)
    names = list(STATISTICS)
    return " AND ".join(f"{names[f]} {'>' if side else '<='} {value!r}D" for (f, side), value in sorted(tightest.items()))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit rules on up to ``rows`` labelled, not held-out documents.

    Without labels every text scores one half; with labels of one kind, near that kind.
    """
    known = labels.where(~held_out("doc_id") & F.col("quality").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("label", "text")
    assembler = VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
    # A few numbers for each of a bounded number of rows: one task fits them without a shuffle in each step.
    table = stored(with_statistics(texts), "quality-statistics").coalesce(1)
    kinds = {r[0] for r in table.select("label").distinct().collect()}
    if len(kinds) < 2:
        return QualityModel([], {0.0: -20.0, 1.0: 20.0}[kinds.pop()] if kinds else 0.0)
    forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, maxBins=64, seed=1).fit(assembler.transform(table))
    rules = sorted({_rule(path) for tree in forest.trees for path in _paths(tree._call_java("rootNode"))})
    held = table.select("label", *[F.expr(f"CAST({rule} AS INT)").alias(f"r{i}") for i, rule in enumerate(rules)])
    assembler = VectorAssembler(inputCols=held.columns[1:], outputCol="features")
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=LASSO, maxIter=STEPS)
    fitted = lasso.fit(assembler.transform(stored(held, "quality-rules").coalesce(1)))
    weighed = zip(rules, fitted.coefficients.toArray().tolist(), strict=True)
    return QualityModel([(rule, w) for rule, w in weighed if w], float(fitted.intercept))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document a score from 0 to 1, higher where its text is more likely to be of quality 1."""
    model = train(documents, labels)
    measured = with_statistics(documents.select("doc_id", held_out("doc_id").alias("held_out"), "text"))
    scored = measured.select("doc_id", "held_out", F.expr(model.expression()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_quality(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with their columns as they are."""
    model = train(documents, labels)
    measured = with_statistics(documents.select(F.struct("*").alias("document"), "text"))
    return measured.where(F.expr(model.expression()) >= least).select("document.*")


def quality_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
