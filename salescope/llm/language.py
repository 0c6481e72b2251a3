"""Language identification with error-correcting output codes.

Every language has a codeword.  For each bit, a binary classifier on byte
n-grams tells the languages with a 1 from those with a 0; a text's language is
the one whose codeword its answers fit best, each answer weighted by how well
its classifier separates the languages.  A few wrong bits do not change the
result, and a text that fits two codewords about equally is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.llm import wordscan
from salescope.llm.staging import map_texts

UNKNOWN = "und"
GRAMS = 3
FEATURES = 1 << 14
BITS = 15
# Labelled texts of each language to learn from, at most about.
TRAINING_TEXTS = 20_000
EVIDENCE = 64
AMBIGUOUS = 0.6

_letter = regex.compile(r"\p{L}").search


def _features(data: np.ndarray) -> np.ndarray:
    """A number below FEATURES for each run of GRAMS bytes, A-Z in lower case."""
    n = len(data) - GRAMS + 1
    code = np.zeros(max(n, 0), np.uint32)
    for i in range(GRAMS if n > 0 else 0):
        code = code * np.uint32(0x01000193) + wordscan.LOWER[data[i:i + n]]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)


def codewords(languages: int, bits: int = BITS) -> np.ndarray:
    """A row of 1 and -1 for each language.  With few languages these are all
    distinct ways to split them; with more, the best of many random codes."""
    if languages < 2:
        return np.ones((languages, 1))
    if 2 ** (languages - 1) - 1 <= bits:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    bits = max(bits, 4 * int(np.ceil(np.log2(languages))))
    random = np.random.default_rng(3)
    best, found = -1, None
    for _ in range(200):
        code = np.where(random.permuted(np.tile(np.arange(languages), (bits, 1)), axis=1).T
                        < languages // 2, 1.0, -1.0)
        apart = (bits - (code @ code.T)[~np.eye(languages, dtype=bool)].max()) / 2
        if apart > best:
            best, found = apart, code
    return found


@dataclass
class LanguageModel:
    """What the bit classifiers learned; small whatever the corpus."""

    languages: list[str]
    code: np.ndarray       # languages by bits
    weights: np.ndarray    # bits by features: log odds of a 1
    trust: np.ndarray      # how far each bit's classifier is trusted

    def classify(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of every text, as an index, and its share of
        the fit over all languages."""
        grams = _features(data)
        ends = np.clip(at[1:] - GRAMS + 1, at[:-1], None)
        n = ends - at[:-1]
        loss = np.zeros((len(n), len(self.languages)))
        for bit, table in enumerate(self.weights):
            total = np.zeros(len(grams) + 1)
            np.cumsum(table[grams], out=total[1:])
            ends_ = np.minimum(ends, len(grams))
            margin = (total[ends_] - total[np.minimum(at[:-1], ends_)]) / np.maximum(n, 1)
            margin *= np.minimum(n, EVIDENCE)
            loss += self.trust[bit] * np.logaddexp(0, -margin[:, None] * self.code[:, bit])
        fit = np.exp(loss.min(1, keepdims=True) - loss)
        return loss.argmin(1), 1 / fit.sum(1)


def learn(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit the bit classifiers on (doc_id, text, lang) rows with a language.

    At most about ``texts`` texts of each language are read, chosen by a hash of
    doc_id.  Tasks count n-grams; the session gets one number for each language
    and feature.
    """
    labelled = labelled.where("lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    order = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(languages), FEATURES), np.int64)
        for block in wordscan.blocks(batches):
            data, at = wordscan.text_bytes(block.column("text"))
            grams = _features(data)
            for lang, begin, end in zip(block.column("lang").to_pylist(), at[:-1], at[1:]):
                found[order[lang]] += np.bincount(grams[begin:max(begin, end - GRAMS + 1)],
                                                  minlength=FEATURES)
        lang, feature = np.nonzero(found)
        if len(lang):
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang), pa.array(feature), pa.array(found[lang, feature])],
                ["lang", "feature", "n"])

    counts = np.full((len(languages), FEATURES), 0.5)
    if languages:
        share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                               for x in (lang, min(1.0, texts / n))])
        chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
                                < share[F.col("lang")])
        rows = (map_texts(chosen.select("text", "lang"), count, "lang long, feature long, n long")
                .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
        counts[rows["lang"].to_numpy(), rows["feature"].to_numpy()] += rows["n"].to_numpy()
    rates = counts / counts.sum(1, keepdims=True)
    code = codewords(len(languages))
    weights, trust = [], []
    for column in code.T:
        if len(languages) < 2:
            weights.append(np.zeros(FEATURES))
            trust.append(1.0)
            continue
        odds = np.log(rates[column > 0].mean(0)) - np.log(rates[column < 0].mean(0))
        weights.append(odds)
        trust.append(max(float((column * (rates @ odds)).min()), 0.01))
    return LanguageModel(languages, code, np.array(weights), np.array(trust) / max([*trust, 1e-9]))


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to every row of ``docs``, of
    whose columns only those in ``keep`` stay (all by default).

    lang_pred is one of the model's languages, or ``und`` with a score of 0 for a
    text that is null or has no letter, and for all texts if the model knows no
    language.  ambiguous marks those and texts that fit two codewords about as
    well.  Whole texts are read.  Columns of ``docs`` with the names of the added
    ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")
    keep = [name for name in docs.columns if keep is None or name in keep]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for block in wordscan.blocks(batches):
            texts = block.column("text")
            known = np.array([bool(model.languages and t and _letter(t))
                              for t in texts.to_pylist()])
            if known.any():
                best, score = model.classify(*wordscan.text_bytes(texts))
                score = np.where(known, score, 0.0)
            else:
                best, score = np.zeros(len(known), int), np.zeros(len(known))
            lang = [model.languages[i] if k else UNKNOWN for i, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [*block.select(keep).columns, pa.array(lang, pa.string()), pa.array(score),
                 pa.array(score < AMBIGUOUS)],
                [*keep, "lang_pred", "score", "ambiguous"])

    schema = (StructType([docs.schema[name] for name in keep]).add("lang_pred", "string").add("score", "double")
              .add("ambiguous", "boolean"))
    return map_texts(docs, run, schema)
