"""Language identification by error-correcting output codes.

Every language has a codeword.  One binary classifier per bit predicts, from
hashed character n-grams, whether a text's language has that bit set.  Decoding
adds up each bit's loss, weighted by how reliable its classifier is, and takes
the language with the least; a close second marks the text as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletext.llm.arrays import text_slices
from tabletext.sources.tables import read_table

UNDETERMINED = "und"
DIMENSIONS = 4096
# Texts that the classifiers are fitted on, at most: of one language, and of all.
MAX_PER_LANGUAGE, MAX_TEXTS = 400, 20_000
AMBIGUOUS_MARGIN = 0.15

# Letters, and a few numerals like ½ that only look alike to a pattern.
_MAYBE_LETTER = re.compile(r"[^\W\d_]")
_LOWER = np.full(256, 0x20, np.uint32)
_LOWER[0x80:] = np.arange(0x80, 0x100)
_LOWER[ord("a") : ord("z") + 1] = _LOWER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_ROWS = 256


def ngram_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Unit vectors of hashed counts of one to three letters in a row, some rows at a time."""
    for _, offsets, data in text_slices(column):
        letters = _LOWER[data]
        for a in range(0, len(offsets) - 1, _ROWS):
            cut = offsets[a : a + _ROWS + 1]
            part = letters[cut[0] : cut[-1]]
            rows = len(cut) - 1
            row = np.repeat(np.arange(rows, dtype=np.int64) * DIMENSIONS, np.diff(cut))
            counts = np.zeros(rows * DIMENSIONS)
            code = part
            for n in range(3):
                if n:
                    code = (code[:-1] << np.uint32(8)) | part[n:]
                    code &= np.uint32(0xFFFFFF)
                same = row[: len(code)] == row[n:]  # not across texts
                slot = ((code + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(20)
                counts += np.bincount((row[: len(code)] + slot)[same], minlength=len(counts))
            x = np.sqrt(counts.reshape(rows, DIMENSIONS))
            yield x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 per language, any two rows far apart.

    Up to five languages get every way to split them in two; more get the best
    of some random codes, with a length that grows with the logarithm of ``n``.
    """
    if n <= 5:
        splits = np.arange(1, max(2, 1 << (n - 1)))
        return np.where((splits[None] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    draw = np.random.default_rng(7)
    codes = [draw.choice([-1.0, 1.0], (n, int(np.ceil(15 * np.log2(n))))) for _ in range(50)]
    return min(codes, key=lambda c: (c @ c.T - c.shape[1] * 2 * np.eye(n)).max())


def has_letter(text: str | None) -> bool:
    return text is not None and any(found[0].isalpha() for found in _MAYBE_LETTER.finditer(text))


class Model:
    """Languages, their codewords, and one ridge classifier per bit with its reliability."""

    def __init__(self, x: np.ndarray, languages: list[str], ridge: float = 0.3):
        self.names = sorted(set(languages))
        self.codes = codewords(len(self.names))
        y = self.codes[np.searchsorted(self.names, languages)]
        # The same solution through the smaller of two matrices; neither grows with the number of languages.
        if len(x) <= x.shape[1]:
            inverse = np.linalg.inv(x @ x.T + ridge * np.eye(len(x)))
            dual = inverse @ y
            self.weights = x.T @ dual
            left_out = y - dual / np.diag(inverse)[:, None]  # each text predicted from the others
        else:
            inverse = np.linalg.inv(x.T @ x + ridge * np.eye(x.shape[1]))
            self.weights = inverse @ (x.T @ y)
            own = np.einsum("ij,ij->i", x @ inverse.astype(x.dtype), x)[:, None]
            left_out = y - (y - x @ self.weights) / (1 - own)
        self.reliability = np.maximum((left_out * y > 0).mean(0) - 0.5, 0.01)
        self.reliability /= self.reliability.sum()

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the nearest codeword, a score from 0 to 1, and the lead over the second."""
        margins = np.clip(x @ self.weights, -1, 1)
        loss = ((1 - margins[:, None] * self.codes[None]) * self.reliability).sum(2)
        best = loss.argmin(1)
        odds = np.exp(-8 * (loss - loss.min(1, keepdims=True)))
        ordered = np.sort(loss, axis=1)
        lead = ordered[:, 1] - ordered[:, 0] if loss.shape[1] > 1 else np.ones(len(x))
        return best, 1 / odds.sum(1), lead


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = [row.astype(np.float32).tobytes() for part in ngram_features(batch.column(1)) for row in part]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.binary())], names=["lang", "x"])


def fit(labelled: DataFrame, *, max_per_language: int = MAX_PER_LANGUAGE) -> Model | None:
    """Fit on at most ``max_per_language`` texts of each language of ``labelled (doc_id, text, lang)``.

    All languages together give at most ``MAX_TEXTS``.  Texts are chosen by a
    hash of their id; rows without language, id or text are ignored, and
    repeated rows count once or more.  None if no row is left.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    usable = labelled.where("doc_id is not null and lang is not null and text is not null")
    # Of a large language only the lowest hashes, about twice as many as needed, are ranked: ranking takes one task each.
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("_size"))
    max_per_language = min(max_per_language, max(1, MAX_TEXTS // max(1, sizes.count())))
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5
    near = usable.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(place * F.col("_size") < 2 * max_per_language)
    chosen = near.withColumn("_n", rank).where(F.col("_n") <= max_per_language)
    texts = usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")  # bounded by the sample
    rows = texts.select("lang", "text").mapInArrow(_sample_features, "lang string, x binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["x"])))
    return Model(np.stack([np.frombuffer(r["x"], np.float32) for r in rows]), [r["lang"] for r in rows])


def _predictions(model: Model | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            lettered = np.array([has_letter(t) for t in texts.to_pylist()], bool)
            if model is None:
                lettered[:] = False
                found = [(np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts)))]
            else:
                found = [model.decode(x) for x in ngram_features(texts)]
            best, score, lead = (np.concatenate(x) for x in zip(*found))
            names = np.array([*(model.names if model else []), UNDETERMINED], object)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(names[np.where(lettered, best, len(names) - 1)], pa.string()),
                    pa.array(np.where(lettered, score, 0.0)),
                    pa.array(~lettered | (lead < AMBIGUOUS_MARGIN)),
                ],
                names=["doc_id", "lang_pred", "score", "ambiguous"],
            )

    return run


def identify(docs: DataFrame, model: Model | None, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    The language is ``und`` with score 0 if the text is NULL or has no letter.
    The whole text counts, and nothing else does.  Repeated rows come back as
    often as they went in.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return texts.mapInArrow(_predictions(model), f"doc_id {id_type}, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the documents that are not held out (three of four)."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return identify(docs, fit(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )
