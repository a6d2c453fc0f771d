"""Secrets in texts: candidates by shape, and a random forest that removes false alarms."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigwatch.llm.spans import match_spans
from sigwatch.llm.staging import staged

#: What stands before a value that a text itself calls a secret, as in ``password=`` or ``"api_key": "``.
ASSIGNED = (r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|credentials?|(?:api|access|private|secret|auth)[_ -]?key)"
            r"""["' ]{0,2}[:=]{1,2}>?["' ]{0,2}""")
#: Such a value from four characters on, up to a quote, bracket, separator or the end of a sentence; or any long run of key characters.
CANDIDATE = (rf"""(?<=[:=>]["' ]{{0,2}})(?<={ASSIGNED})[^\s"'`<>,;&()\[\]{{}}:=][^\s"'`<>,;&()\[\]{{}}]{{2,}}[^\s"'`<>,;&()\[\]{{}}.:!?]"""
             r"|(?<![\w+/-])[\w+/-]{16,}+={0,2}")
NEAR = 40
NUMBERS = ["length", "transitions", "coverage"]


def find_candidates(files: DataFrame) -> DataFrame:
    """``doc_id, path, start, end, value, before, after`` of every long run of key
    characters and every value after a word such as password.

    ``before`` and ``after`` are the 40 characters around it.  A null text has
    no candidates; a null path counts as empty.
    """
    text = F.col("text")
    spans = match_spans(text, CANDIDATE, lambda _: F.lit(True))
    each = files.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("path"), F.lit("")).alias("path"), F.transform(
        spans, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            text.substr(F.greatest(s["start"] - NEAR, F.lit(0)) + 1, F.least(s["start"], F.lit(NEAR))).alias("before"),
            text.substr(s["end"] + 1, F.lit(NEAR)).alias("after"))).alias("found"))
    return each.select("doc_id", "path", F.explode("found").alias("s")).select("doc_id", "path", "s.*")


def common_words(docs: DataFrame, size: int = 500) -> list[str]:
    """The ``size`` most frequent words of three or more letters in all texts: the dictionary."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,}+"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size)
    return [r.word for r in top.collect()]


def _transitions(value: Column) -> Column:
    """Changes between lower case, upper case, digits and other characters, per character."""
    classes = value
    for pattern, name in (("[a-z]+", "a"), ("[A-Z]+", "B"), ("[0-9]+", "0"), ("[^aB0]+", "_")):
        classes = F.regexp_replace(classes, pattern, name)
    return (F.length(classes) - 1) / F.length(value)


def with_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Adds what the forest looks at: length, transitions, dictionary coverage, path parts and neighbouring words."""
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    uncovered = F.length(F.regexp_replace(F.lower("value"), known, ""))
    word = F.lit(r"[\p{L}\p{N}]++|=|:")
    return (candidates.withColumn("length", F.length("value").cast("double"))
            .withColumn("transitions", _transitions(F.col("value")))
            .withColumn("coverage", 1 - uncovered / F.length("value"))
            .withColumn("path_parts", F.regexp_extract_all(F.lower("path"), F.lit(r"[^/.]++"), F.lit(0)))
            .withColumn("neighbours", F.concat(
                F.slice(F.reverse(F.regexp_extract_all(F.lower("before"), word, F.lit(0))), 1, 2),
                F.slice(F.regexp_extract_all(F.lower("after"), word, F.lit(0)), 1, 1))))


def train_filter(findings: DataFrame, dictionary: list[str], trees: int = 30, depth: int = 8, seed: int = 3) -> PipelineModel | None:
    """Learns from findings (the columns of ``find_candidates`` and ``label``, 1 for a real secret).

    None if the findings do not hold both labels, since then nothing can be told apart.
    """
    rows = staged(with_features(findings, dictionary), "findings")
    if rows.filter("label IS NOT NULL").select("label").distinct().count() < 2:
        return None
    stages = [HashingTF(inputCol="path_parts", outputCol="path_vector", numFeatures=32),
              HashingTF(inputCol="neighbours", outputCol="neighbour_vector", numFeatures=128),
              VectorAssembler(inputCols=[*NUMBERS, "path_vector", "neighbour_vector"], outputCol="features"),
              RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird")]
    return Pipeline(stages=stages).fit(rows.filter("label IS NOT NULL"))


def judge_candidates(candidates: DataFrame, model: PipelineModel | None, dictionary: list[str], threshold: float = 0.5) -> DataFrame:
    """The forest's verdict on every candidate (the columns of ``find_candidates``).

    Returns ``doc_id, start, end, score, is_secret, value``.  Callers that also
    learn from the candidates store them once and pass them here.  Without a
    model no false alarm is known, and every candidate is a secret with score 1.
    """
    judged, score = candidates, F.lit(1.0)
    if model is not None:
        judged, score = model.transform(with_features(candidates, dictionary)), vector_to_array("probability")[1]
    return judged.select("doc_id", "start", "end", score.alias("score"), (score >= threshold).alias("is_secret"), "value")


def scan_secrets(files: DataFrame, model: PipelineModel | None, dictionary: list[str], threshold: float = 0.5) -> DataFrame:
    """Every candidate of every whole text with the forest's verdict.

    Returns ``doc_id, start, end, score, is_secret, value``; positions count
    characters from 0, ``end`` exclusive.  ``is_secret`` is false for the false
    alarms.  A null or empty text has no rows, repeated rows repeat theirs,
    and an empty table gives an empty result.
    """
    return judge_candidates(find_candidates(files), model, dictionary, threshold)
