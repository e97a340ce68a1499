"""Document quality from a conditional random field over its lines.

A linear chain gives every line the label good or bad, from features of the
line itself and of the lines before and after it. Forward and backward passes
yield each line's probability of being good, and the document's quality is
their mean weighted by line length.

Only documents are labelled, so in fitting every line takes its document's
label; what good and bad documents share, such as a license line, comes out
as evidence for neither.

Edge cases: null, empty and blank texts count as one empty line; equal texts
score alike; texts without line breaks are one line; without labels of both
kinds every document scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import chain
from leadflow.llm.chain import Chain
from leadflow.llm.frames import labelled_sample
from leadflow.sources.tables import read_table

FEATURES = (
    "words", "short line", "mean word length", "repeated words", "same word twice running", "capitals", "digits",
    "symbols", "table bars", "doubled marks", "ends a sentence", "starts a sentence",
)
SYMBOLS = "#$%&*<>=[]{}\\^_~|/@+"


def line_features(line: str) -> list[float]:
    """The values of ``FEATURES``, each from 0 to about 1."""
    words = line.split()
    if not words:
        return [0.0, 1.0] + [0.0] * (len(FEATURES) - 2)
    n, chars = len(words), len(line)
    running = sum(map(str.__eq__, words[1:], words))
    symbols = sum(map(line.count, SYMBOLS))
    return [
        min(1.0, np.log1p(n) / 8), float(n < 4), min(1.0, chars / n / 16), 1 - len(set(words)) / n, running / n,
        capitals(line), min(1.0, 4 * sum(map(line.count, "0123456789")) / chars), min(1.0, 8 * symbols / chars),
        min(1.0, 2 * line.count("|") / n), min(1.0, (line.count("!!") + line.count("??")) / n),
        float(line.rstrip()[-1] in ".!?"), float(line.lstrip()[0].isupper()),
    ]


def capitals(line: str) -> float:
    """Share of capitals among a line's first and last letters of words, so
    that ordinary sentences and names stay low."""
    if line.isupper():
        return 1.0
    words = line.split()
    return sum(w[-1].isupper() or w[1:2].isupper() for w in words) / len(words)


def document(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line beside those of its neighbours (zero beyond the
    ends), and the lines' lengths."""
    lines = [x for x in (text or "").split("\n") if x.strip()] or [""]
    own = np.array([line_features(x) for x in lines])
    edge = np.zeros((1, own.shape[1]))
    before, after = np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])
    return np.hstack([own, before, after, np.ones((len(own), 1))]), np.array([len(x) + 1.0 for x in lines])


def fit(sample: list[tuple[str, int]]) -> Chain | None:
    """A chain that has learned from labelled texts; None if they are all of
    one kind. Good and bad documents count the same in all, however many there
    are of each, and so does each document of a kind, however long it is."""
    labels = np.array([label for _, label in sample], dtype=np.int64)
    if len(set(labels)) < 2:
        return None
    docs = [document(text)[0] for text, _ in sample]
    lines = [len(d) for d in docs]
    counts_as = 0.5 / np.bincount(labels)[labels] / lines
    return chain.fit(np.vstack(docs), lines, np.repeat(labels, lines), counts_as, kinds=2)


def qualities(texts: Iterable[str | None], fitted: Chain | None) -> np.ndarray:
    """The length-weighted share of good lines of each text."""
    docs = [document(t) for t in texts]
    if fitted is None or not docs:
        return np.full(len(docs), 0.5)
    lines = [len(rows) for rows, _ in docs]
    good = fitted.marginals(np.vstack([rows for rows, _ in docs]), lines)[0][:, 1]
    sizes, starts = np.concatenate([size for _, size in docs]), np.cumsum(lines) - lines
    return np.clip(np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts), 0, 1)


def quality(text: Column, fitted: Chain | None) -> Column:
    """The quality of ``text``, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(qualities(texts, fitted))

    return score(text)


#: Labelled documents to fit on, and characters in all of them.
SAMPLE_ROWS, SAMPLE_CHARS = 8_000, 20_000_000
#: Documents from here on count as good.
THRESHOLD = 0.3


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document. A fifth of the ids, by checksum, is held out:
    their labels are never learned from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = lambda id_: F.crc32(id_.cast("string")) % 5 == 0
    sample = labelled_sample(docs, labels.where(~held_out(F.col("doc_id"))), "quality", SAMPLE_ROWS, SAMPLE_CHARS)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), fit(sample)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
