"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of all labelled texts with one grouped sum.  The table of log
probabilities (one column per language) is small and travels with the scoring function, which
looks up the n-grams of a text in numpy and adds their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
LONGEST = 3
UNKNOWN = "und"
# Characters scored at once, so that a very long text needs no more memory than a short one.
PIECE = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the log probability of every n-gram bucket in each of them."""

    languages: tuple[str, ...]
    log_prob: np.ndarray
    log_prior: np.ndarray


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of 1 to ``LONGEST`` characters of a lower-cased text, in pieces."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    for start in range(0, len(chars), PIECE):
        piece = chars[start : start + PIECE + LONGEST - 1]
        gram = np.zeros(len(piece), dtype=np.uint32)
        for n in range(1, LONGEST + 1):
            gram = gram[: len(piece) - n + 1] * np.uint32(0x9E3779B1) + piece[n - 1 :] + np.uint32(n)
            mixed = gram[:PIECE] * np.uint32(0x85EBCA6B)
            yield mixed >> np.uint32(16)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of every text with a language; null texts and languages are left out.

    Each task sends one count per language and n-gram bucket.  The driver receives the final table,
    which has at most ``BUCKETS`` rows for each language, however many texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                mine = counts.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
                mine[BUCKETS] += 1
                for buckets in ngram_buckets(text.as_py()):
                    mine[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
        for lang, mine in counts.items():
            used = np.flatnonzero(mine)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used.astype(np.int32)), pa.array(mine[used])],
                names=["lang", "bucket", "n"],
            )

    labelled = docs.select(docs[lang_col].alias("lang"), docs[text_col].alias("text")).dropna()
    sums = (
        labelled.mapInArrow(count, "lang string, bucket int, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names = sums.column("lang").to_numpy(zero_copy_only=False)
    languages, which = np.unique(names.astype(str), return_inverse=True)
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[sums.column("bucket").to_numpy(), which] = sums.column("n").to_numpy()
    grams = table[:BUCKETS] + 0.5
    rows = table[BUCKETS]
    log_prob = np.log(grams / grams.sum(axis=0)).astype(np.float32)
    return LanguageModel(tuple(languages.tolist()), log_prob, np.log(np.maximum(rows, 1) / max(rows.sum(), 1)))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, the most probable language of the whole text, and its probability ``score``.

    A text that is null or has no letter, or any text if the model knows no language, gets ``und``
    and 0.  Ties go to the first language in alphabetical order.
    """

    @F.arrow_udf("lang string, score double")
    def score(column: pa.Array) -> pa.Array:
        langs, scores = [], []
        for value in column:
            one = value.as_py()
            if not one or not model.languages or not any(map(str.isalpha, one)):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = model.log_prior.copy()
            for buckets in ngram_buckets(one):
                total += np.bincount(buckets, minlength=BUCKETS) @ model.log_prob if len(buckets) > BUCKETS else (
                    model.log_prob[buckets].sum(axis=0, dtype=np.float64)
                )
            best = int(total.argmax())
            langs.append(model.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return score(text)
