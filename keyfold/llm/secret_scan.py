"""Secret scan: long tokens judged by a random forest, in DataFrame operations.

Candidates are words with a long run of key characters. Most are no secrets:
names, paths, compound words. A forest trained on labelled findings tells them
apart by length, character transitions, the share of the word that common
words cover, the file's path and the words around it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run of key characters that makes a candidate.
SHORTEST = 20
#: Labelled findings used for training, at most.
TRAINING_ROWS = 20_000
#: Common words used as the dictionary, at most.
DICTIONARY_WORDS = 200
FEATURES = {
    "length": "char_length(word)",
    "transitions": "regexp_count(word, '[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])')",
    "distinct": "size(array_distinct(split(word, ''))) / char_length(word)",
    "digits": "regexp_count(word, '[0-9]') / char_length(word)",
    "covered": "1 - char_length(regexp_replace(lower(word), dictionary, '')) / char_length(word)",
    "test_path": "cast(path rlike '(?i)test|example|sample|doc' as int)",
    "named": "cast(concat_ws(' ', before2, before1, word) rlike "
             "'(?i)key|token|secret|passw|credential|auth' as int)",
    "assigned": "cast(concat(before1, word) rlike '[=:]' as int)",
    "prose_after": "cast(after1 rlike '^[A-Za-z]+[.,]?$' as int)",
}


def findings(docs: DataFrame, path: str = "source") -> DataFrame:
    """Candidates: ``doc_id, path, position`` (in words), ``word`` and its neighbours.

    Looks at every word of every ``text``; null texts have none. ``path`` names
    the column that tells where a document comes from.
    """
    words = docs.select("doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
                        F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), r"\s+").alias("words"))
    return words.select("doc_id", "path", F.explode(F.expr(f"""filter(transform(words, (x, i) ->
        if(char_length(x) >= {SHORTEST}, struct(i as position, x as word, coalesce(get(words, i - 2), '') as before2,
           coalesce(get(words, i - 1), '') as before1, coalesce(get(words, i + 1), '') as after1), null)),
        f -> f.word rlike '[A-Za-z0-9+/_-]{{{SHORTEST}}}')""")).alias("f")).select("doc_id", "path", "f.*")


def with_features(found: DataFrame, dictionary: str) -> DataFrame:
    named = found.withColumn("dictionary", F.lit(dictionary))
    return named.selectExpr("*", *[f"cast({sql} as double) as f_{name}" for name, sql in FEATURES.items()]).drop("dictionary")


def dictionary_of(labelled: DataFrame) -> str:
    """A pattern of the words most common beside labelled findings."""
    words = labelled.select(F.explode(F.array("before2", "before1", "after1")).alias("w")).select(
        F.lower(F.regexp_replace("w", "[^A-Za-z]", "")).alias("w")).filter("char_length(w) between 2 and 12")
    common = words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(DICTIONARY_WORDS).collect()
    return "|".join(sorted((r.w for r in common), key=lambda w: (-len(w), w))) or "(?!)"


def train_filter(labelled: DataFrame) -> tuple[PipelineModel | None, str]:
    """Fit the forest on findings with a ``label`` (1: a secret).

    Uses at most TRAINING_ROWS of them, drawn evenly by hash; repeated rows count
    each time. Returns the model and its dictionary. Findings that all have the
    same label, or none at all, teach nothing: the model is then None.
    """
    sample = labelled.orderBy(F.xxhash64("doc_id", "position", "word")).limit(TRAINING_ROWS).persist()
    if sample.select("label").distinct().count() < 2:
        sample.unpersist()
        return None, ""
    dictionary = dictionary_of(sample)
    assembler = VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", numTrees=20, maxDepth=6, seed=11)
    rows = assembler.transform(with_features(sample, dictionary)).select("features", F.col("label").cast("double"))
    model = PipelineModel([assembler, forest.fit(rows)])
    sample.unpersist()
    return model, dictionary


def scan(docs: DataFrame, model: PipelineModel | None, dictionary: str, path: str = "source") -> DataFrame:
    """Judge every candidate: ``doc_id, position, length, word_sha256, probability, is_secret``.

    Found secrets are given by digest, never as text. Without a model every
    candidate is a possible secret, with probability 1. Each input row is
    scanned, so repeated rows give repeated findings, and an empty table none.
    """
    found = findings(docs, path)
    if model is None:
        return found.select("doc_id", F.col("position").cast("long"), F.char_length("word").cast("long").alias("length"),
                            F.sha2("word", 256).alias("word_sha256"), F.lit(1.0).alias("probability"), F.lit(True).alias("is_secret"))
    judged = model.transform(with_features(found, dictionary))
    return judged.select("doc_id", F.col("position").cast("long"), F.char_length("word").cast("long").alias("length"),
                         F.sha2("word", 256).alias("word_sha256"),
                         vector_to_array("probability")[1].alias("probability"),
                         (F.col("prediction") == 1).alias("is_secret"))
