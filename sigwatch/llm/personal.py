"""Personal data in texts, and the words around it that give it away.

Email addresses, IP addresses, card numbers and phone numbers are found by
pattern.  Removing them is not enough where other words still point to them:
a name that stands beside one address in every document reveals it.  How
much a word reveals is measured over the corpus, as the share of an entity's
information (in bits) that the word carries about it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigwatch.llm.components import connected_components
from sigwatch.llm.spans import SPANS, match_spans
from sigwatch.llm.staging import staged

#: Patterns by kind, in the order of results.  Possessive repeats and the look-behinds only save
#: time on long runs of one character class; they match the same places.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WORD = r"\p{L}[\p{L}\p{N}]{2,}+"
#: Near-copies share one of these bands of least shingle hashes: with five-word shingles and a similarity of 0.8 in 98 of 100 cases
SHINGLE_WORDS, COPY_BANDS, COPY_BAND_ROWS = 5, 6, 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2}|)(?:\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def personal_spans(text: Column) -> Column:
    """All personal data in a text: ``kind, start, end, value``, by kind and then by start."""

    def of_kind(kind: str, pattern: str) -> Column:
        return F.transform(match_spans(text, pattern, lambda value: _valid(kind, value)), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))

    return F.concat(*[of_kind(kind, pattern) for kind, pattern in PATTERNS.items()])


def _words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, term``: the different words of each text."""
    return docs.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))).alias("term"))


def _groups_of_copies(texts: DataFrame) -> DataFrame:
    """``doc_id, group``: ``masked`` texts that are near-copies of each other, by MinHash bands of their word shingles."""
    words = texts.select("doc_id", F.regexp_extract_all(F.lower("masked"), F.lit(r"\S+"), F.lit(0)).alias("words"))
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    shingled = words.select("doc_id", F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        F.slice("words", i + 1, SHINGLE_WORDS))).alias("shingles"))

    def least(seed: int) -> Column:
        return F.array_min(F.transform("shingles", lambda h: F.xxhash64(h, F.lit(seed))))

    bands = [F.xxhash64(F.lit(band), *[least(band * COPY_BAND_ROWS + row) for row in range(COPY_BAND_ROWS)]) for band in range(COPY_BANDS)]
    banded = staged(shingled.select("doc_id", F.explode(F.array(*bands)).alias("band")), "copy-bands")
    firsts = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("last > first")
    merged = connected_components(banded.join(firsts, "band").select("doc_id", "first").distinct())
    return texts.select("doc_id").distinct().join(merged, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("group"))


def _entities(found: DataFrame) -> DataFrame:
    """``doc_id, entity``: whom or what the personal data of each document names."""
    each = found.select("doc_id", F.explode("base").alias("s"))
    value = F.when(F.col("s.kind").isin("card", "phone"), _digits(F.col("s.value"))).otherwise(F.lower("s.value"))
    return each.select("doc_id", F.concat_ws(":", "s.kind", value).alias("entity")).distinct()


def revealing_terms(found: DataFrame, threshold: float, evidence: int) -> DataFrame:
    """``term, disclosure`` for terms that reveal an entity, from ``doc_id, text, base``.

    Disclosure is the pointwise mutual information of term and entity over
    the entity's own information: 1 when the term stands only in documents
    that name the entity, 0 when it says nothing about it.  Probabilities
    are shares of all documents, and a pair counts wherever in a document its
    two parts stand.  ``evidence`` is how many documents that are no
    near-duplicates of each other must show the pair, so that copies of one
    text prove nothing.
    """
    n_docs = found.count()
    entities = staged(_entities(found), "entities")
    counted = staged(entities.groupBy("entity").agg(F.count("*").alias("with_entity")).filter(F.col("with_entity") >= evidence), "repeated")
    if counted.isEmpty():
        return found.sparkSession.createDataFrame([], "term string, disclosure double")
    known = entities.join(counted, "entity")
    hidden = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(" | ").alias("label")))
    holders = staged(found.join(known.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", _masked(F.col("text"), hidden).alias("masked")), "holders")
    known = staged(known.join(_groups_of_copies(holders), "doc_id"), "known")
    proven = known.groupBy("entity").agg(F.count_distinct("group").alias("groups")).filter(F.col("groups") >= evidence)
    known = known.join(proven.select("entity"), "entity", "left_semi")
    own = F.log(F.lit(float(n_docs + 1)) / F.col("with_entity"))
    frequency = _words(found).groupBy("term").agg(F.count("*").alias("with_term")).filter(F.col("with_term") >= evidence)
    # a term in more documents than this cannot reach the threshold, even if it stands in all that name the entity
    rare = F.col("with_term") <= F.lit(float(n_docs)) * F.exp(-threshold * own) * 1.000001
    # such terms of a document's commonest entity are too common for all its others, and go before they meet them
    commonest = known.groupBy("doc_id").agg(F.max("with_entity").alias("with_entity"))
    telling = _words(holders, "masked").distinct().join(frequency, "term").join(commonest, "doc_id").filter(rare).drop("with_entity")
    pairs = (telling.join(known, "doc_id").filter(rare)
             .groupBy("entity", "term", "with_entity", "with_term").agg(F.count("*").alias("both"), F.count_distinct("group").alias("groups"))
             .filter(F.col("groups") >= evidence))
    shared = F.log(F.col("both") * F.lit(float(n_docs)) / (F.col("with_entity") * F.col("with_term")))
    return (pairs.select("term", F.least(shared / own, F.lit(1.0)).alias("disclosure")).filter(F.col("disclosure") >= threshold)
            .groupBy("term").agg(F.max("disclosure").alias("disclosure")))


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its label; overlapping spans become one gap."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["label"].alias("label"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        kept = F.when(fresh, F.concat(text.substr(done["at"] + 1, s["start"] - done["at"]), s["label"])).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], kept).alias("out"))

    return F.aggregate(ordered, start, step, lambda done: F.concat(
        done["out"], text.substr(done["at"] + 1, F.greatest(F.char_length(text) - done["at"], F.lit(0)))))


def sanitise(docs: DataFrame, generalise_at: float = 0.8, remove_at: float = 0.95, evidence: int = 3) -> DataFrame:
    """Personal data of every whole text, the terms that reveal it, and the text without both.

    Returns per row of ``docs`` (``doc_id, text``): ``base``, an array of ``kind,
    start, end, value`` by kind and start; ``terms``, an array of ``start, end,
    value``; and ``sanitised``, the text with data replaced by its kind and
    terms by ``[TERM]``, or by nothing where their disclosure is ``remove_at``
    or more.  ``sanitised`` is null where nothing was found and the text can
    stay.  A term that reveals an entity to ``generalise_at`` or more is hidden
    in every document, also in those without personal data of their own.

    A null text is read as empty and has no personal data.  Repeated rows
    come back repeated.  An empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    found = staged(rows.withColumn("base", personal_spans(F.col("text"))), "personal-data")
    revealing = staged(revealing_terms(found, generalise_at, evidence), "revealing-terms")
    own = (_words(found).join(revealing, "term").groupBy("doc_id")
           .agg(F.map_from_entries(F.collect_set(F.struct("term", "disclosure"))).alias("revealing"))).withColumnRenamed("doc_id", "own_id")
    told = found.join(own, F.col("doc_id").eqNullSafe(F.col("own_id")), "left")
    in_text = match_spans(F.col("text"), WORD, lambda v: F.map_contains_key("revealing", F.lower(v)))
    apart = F.filter(in_text, lambda t: ~F.exists("base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    told = told.withColumn("terms", F.when(F.col("revealing").isNotNull(), apart).otherwise(F.expr(f"cast(array() as {SPANS})")))
    label = F.concat(F.transform("base", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("label"))),
        F.transform("terms", lambda t: F.struct(
            t["start"].alias("start"), t["end"].alias("end"),
            F.when(F.element_at("revealing", F.lower(t["value"])) >= remove_at, "").otherwise("[TERM]").alias("label"))))
    return told.select("doc_id", "base", "terms", F.when((F.size("base") > 0) | (F.size("terms") > 0), _masked(F.col("text"), label)).alias("sanitised"))
