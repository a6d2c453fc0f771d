"""Quality rules per document, and verdicts per host from their pooled failures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigwatch.llm.staging import staged
from sigwatch.session import map_arrow

SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """How many words stand in a run of ``window`` words that the text has twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    runs = ids[:n]
    for i in range(1, window):  # numbered anew at each step, so no key can overflow
        _, runs = np.unique(runs * len(numbers) + ids[i:i + n], return_inverse=True)
    often = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i:i + n] |= often
    return int(covered.sum())


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated runs."""
    data = (text or "").encode()
    words = data.split()
    letters = b"".join(words)
    chars = len(letters) - len(letters.translate(None, bytes(range(0x80)) + bytes(range(0xC0, 0x100))))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), chars, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


def document_measures(docs: DataFrame) -> DataFrame:
    """``doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measures(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("host"), *map(pa.array, found.T)], NAMES)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string").alias("host"), "text").transform(map_arrow, measure, "doc_id bigint, host string, " + ", ".join(f"{c} bigint" for c in NAMES[2:]))


NAMES = ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def broken_rules() -> dict[str, Column]:
    """The rules a text of a sound host seldom breaks."""
    return {
        "too_short": F.col("n_words") < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "word_length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 12 * F.col("n_words")),
        "repeated_lines": F.col("n_dup_lines") >= 5,
    }


def host_rates(measured: DataFrame) -> DataFrame:
    """``host, n_docs, n_failed, rate``: each host's failure rate, shrunk towards all hosts' rates.

    The beta prior comes from the hosts themselves: its mean is the mean
    of their rates, and its strength follows from how much the rates vary
    beyond chance.  A host with few documents stays near the mean.
    """
    failed = F.greatest(*[c.cast("int") for c in broken_rules().values()])
    hosts = measured.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(failed).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    mean = F.greatest(F.least(F.avg(rate), F.lit(1 - 1e-6)), F.lit(1e-6))
    prior = hosts.agg(mean.alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
                      F.avg(1 / F.col("n_docs")).alias("noise")).first()
    if prior["noise"] is None:  # no host
        return hosts.withColumn("rate", rate)
    mean, chance = prior["mean"], prior["mean"] * (1 - prior["mean"])
    spread = max(prior["spread"] - chance * prior["noise"], chance / 1e4)
    strength = max(chance / spread - 1, 1.0)
    return hosts.withColumn("rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge_documents(docs: DataFrame, max_host_rate: float = 0.5) -> DataFrame:
    """Measures and verdict of every document (``doc_id, text, source``).

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, host_rate``.  ``base_failed`` marks texts
    of under 50 words or more than half in repeated runs of three words.
    Rule failures are pooled by host (``source``).  A document is kept if it
    breaks no rule itself and its host's shrunken failure rate is at most
    ``max_host_rate``: the rest of a bad host is not trusted either.

    A null or empty text has no words and fails.  Documents without a host
    count as one host.  Repeated rows come back repeated.  An empty table
    gives an empty result.
    """
    measured = staged(document_measures(docs).withColumn("host", F.coalesce(F.concat(F.lit("="), "host"), F.lit(""))),
                      "measures")
    rules = broken_rules()
    failed = rules["too_short"] | rules["repetitive"]
    sound = ~F.greatest(*rules.values())
    judged = measured.join(host_rates(measured).select("host", F.col("rate").alias("host_rate")), "host")
    return judged.select("doc_id", *NAMES[2:], failed.alias("base_failed"),
                         (sound & (F.col("host_rate") <= max_host_rate)).alias("kept"), "host_rate")
