"""Language identification in two steps: the family first, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigwatch.llm.staging import staged
from sigwatch.session import map_arrow

#: Families of closely related languages, by ISO 639-1 code; a language not listed is its own family.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
UNKNOWN = "und"


def has_letter(text: Column) -> Column:
    """Whether a text has a letter to tell its language by; false for a null text."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def letter_features(text: str | None, size: int) -> np.ndarray | None:
    """Frequencies of letter pairs and triples, hashed to ``size`` numbers of length 1; None without a letter."""
    lowered = (text or "").lower()
    codes = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), np.uint32)
    common = codes < 0x250
    letters = _LETTERS[np.where(common, codes, 0)]
    if not common.all():
        letters |= ~common & np.fromiter((c.isalpha() for c in lowered), bool, len(codes))
    if not letters.any():
        return None
    codes = np.where(letters, codes, 32)
    codes = np.concatenate([[np.uint32(32)], codes[letters | np.append(letters[1:], True)], [np.uint32(32)]]).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) ^ codes[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - (size.bit_length() - 1))
    counts = np.bincount(np.concatenate([pairs * np.uint32(0x9E3779B1) >> shift, triples * np.uint32(0x9E3779B1) >> shift]),
                         minlength=size)
    weights = np.sqrt(counts)
    return weights / np.linalg.norm(weights)


_LETTERS = np.array([chr(c).isalpha() for c in range(0x250)])


def _features(rows: DataFrame, size: int) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [letter_features(t.as_py(), size) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("place"), pa.array(found, pa.list_(pa.float64()))],
                                             ["lang", "place", "x"])

    return rows.select("lang", "place", "text").transform(
        map_arrow, compute, "lang string, place bigint, x array<double>").filter("x IS NOT NULL")


class LanguageModel:
    """Linear support vector machines in a tree: families at the top, languages below.

    Each family has a machine against all others.  Within a family, each pair
    of languages has one, in the order of ``itertools.combinations``.
    """

    def __init__(self, size: int):
        self.size = size
        self.groups: dict[str | None, tuple[list[str], np.ndarray, np.ndarray]] = {}

    def choose(self, x: np.ndarray) -> tuple[str, float]:
        """The best family and how sure the choice is, from 0 to 1."""
        names, weights, offsets = self.groups[None]
        if len(names) == 1:
            return names[0], 1.0
        margins = np.clip(weights @ x + offsets, -30, 30)
        best = int(margins.argmax())
        return names[best], float(1 / (1 + np.exp(np.partition(margins, -2)[-2] - margins[best])))

    def vote(self, family: str, x: np.ndarray) -> tuple[str, float]:
        """The language of a family that wins most pairs, and how sure its closest pair is, from 0 to 1.

        Equal votes are decided by the sum of margins.
        """
        names, weights, offsets = self.groups[family]
        if len(names) == 1:
            return names[0], 1.0
        margins = np.zeros((len(names), len(names)))
        margins[np.triu_indices(len(names), 1)] = np.clip(weights @ x + offsets, -30, 30)
        margins -= margins.T
        best = max(range(len(names)), key=lambda n: (np.count_nonzero(margins[n] > 0), margins[n].sum()))
        return names[best], float(1 / (1 + np.exp(-2 * np.delete(margins[best], best).min())))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score of a text; ``und`` and 0 if it is null or has no letter."""
        x = letter_features(text, self.size) if self.groups else None
        if x is None:
            return UNKNOWN, 0.0
        family, sure = self.choose(x)
        language, surer = self.vote(family, x)
        return language, sure * surer


def train_languages(labelled: DataFrame, sample: int = 1_000, size: int = 2048, rounds: int = 10) -> LanguageModel:
    """Learns from ``text`` and ``lang``; rows without either teach nothing.

    ``sample`` bounds how many different texts each language is learned from;
    which ones is decided by a hash of the text, and copies count once.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "text"), 1).alias("place")
    known = labelled.filter(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("lang", "text", place)
    total = {r["lang"]: r["count"] for r in known.select("lang", "place").distinct().groupBy("lang").count().collect()}
    model = LanguageModel(size)
    if not total:
        return model
    enough = sample + 8 * sample ** 0.5  # by chance fewer are drawn than expected, but not fewer than ``sample``
    drawn = known.filter(_up_to({lang: int(2**63 * enough / n) if enough < n else 2**63 - 1
                                  for lang, n in total.items()}))
    rows = staged(_features(drawn.distinct(), size), "language-features")
    places: dict[str, list[int]] = {}
    for row in rows.select("lang", "place").collect():
        places.setdefault(row["lang"], []).append(row["place"])
    rows = rows.filter(_up_to({lang: sorted(own)[:sample][-1] for lang, own in places.items()})) if places else rows
    families: dict[str, list[str]] = {}
    for lang in sorted(places):
        families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    if not families:
        return model
    vectors = rows.select("lang", array_to_vector("x").alias("features")).repartition(2).persist()
    try:
        model.groups[None] = _train_families(vectors, families, rounds)
        for family, languages in families.items():
            model.groups[family] = _train_pairs(vectors, languages, rounds)
    finally:
        vectors.unpersist()
    return model


def _up_to(limits: dict[str, int]) -> Column:
    """Whether a row's place is within the limit of its language."""
    limit = F.create_map(*[F.lit(v).cast(kind) for pair in limits.items() for v, kind in zip(pair, ("string", "bigint"))])
    return F.col("place") <= F.element_at(limit, F.col("lang"))


def _machine(vectors: DataFrame, languages: list[str], rounds: int) -> tuple[np.ndarray, float]:
    """Weights and offset of the machine that separates ``languages`` from the other rows."""
    rows = vectors.select(F.col("lang").isin(languages).cast("double").alias("label"), "features")
    trained = LinearSVC(maxIter=rounds, regParam=1e-4, standardization=False).fit(rows)
    return trained.coefficients.toArray(), trained.intercept


def _train_pairs(vectors: DataFrame, names: list[str], rounds: int):
    found = [_machine(vectors.filter(F.col("lang").isin(a, b)), [a], rounds) for a, b in combinations(names, 2)]
    return names, np.array([w for w, _ in found]), np.array([b for _, b in found])


def _train_families(vectors: DataFrame, families: dict[str, list[str]], rounds: int):
    names = list(families)
    weights, offsets = np.zeros((len(names), 0)), np.zeros(len(names))
    if len(names) > 1:
        found = [_machine(vectors, families[name], rounds) for name in (names if len(names) > 2 else names[:1])]
        if len(names) == 2:  # one machine separates two classes both ways
            found.append((-found[0][0], -found[0][1]))
        weights, offsets = np.array([w for w, _ in found]), np.array([b for _, b in found])
    return names, weights, offsets


def name_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the language that each text is written in as ``lang``; it stays as it is if the model knows none."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = [model.predict(text.as_py())[0] for text in batch.column("text")]
            yield batch.set_column(batch.schema.get_field_index("lang"), "lang", pa.array(langs, pa.string()))

    return docs.transform(map_arrow, name, docs.schema) if model.groups else docs


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text; only the text is looked at.

    A null text, or one without a letter, is ``und`` with score 0.  So is every
    text when the model learned from no rows.  Repeated rows come back
    repeated.  An empty table gives an empty result.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").transform(map_arrow, predict, "doc_id bigint, lang_pred string, score double")
