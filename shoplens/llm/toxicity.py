"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on the toxic
passages of toxic text. Each word of a document is one window. It is compressed with
the ordinary dictionary and again with both together; where the toxic dictionary saves
bytes, the word resembles toxic text. The share of such windows gives the document's
score, by thresholds calibrated on labelled documents that trained neither dictionary.

Most of a toxic document is ordinary prose, and labels name whole documents. Its toxic
passages are found by their character runs: those that are in significantly more toxic
than ordinary documents.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import held_in_worker, lower_table, raw_texts, slices

LOWER = lower_table()
RUN = 5  # bytes in a character run
SIGNIFICANT = 4.5  # standard errors between the shares of toxic and ordinary documents
LEVEL = 9
REMEMBERED_WINDOWS = 500_000
#: Zstandard stores an input as it is unless that saves some bytes, and starts no match close to
#: its end. Between runs of one byte, short words are looked up in full and every byte saved counts.
BETWEEN = b"-" * 40 + b" %b " + b"-" * 24


def windows(text: bytes) -> list[bytes]:
    return text.translate(LOWER).split()


@dataclass
class ToxicityModel:
    """Both dictionaries and the calibrated weights of the features."""

    toxic: bytes = b""
    ordinary: bytes = b""
    weights: list[float] = field(default_factory=list)
    prior: float = 0.0

    def features(self, text: bytes) -> np.ndarray:
        """Shares of windows for which the toxic dictionary saves 1, 2 or 3 bytes or more,
        on a logarithmic scale on which a single hit in a short text weighs little."""
        saved = held_in_worker(Savings, self.toxic, self.ordinary)
        found = Counter(map(saved.__getitem__, windows(text)))
        n = sum(found.values())
        hits = [sum(k for byte_count, k in found.items() if byte_count >= least) for least in (1, 2, 3)]
        return np.array([1.0, *(math.log((h + 0.1) / (n + 20)) for h in hits), math.log(n + 20)])

    def score(self, text: bytes) -> float:
        """Likelihood of label 1; a text without words gets the share of toxic documents."""
        if not self.toxic or not text.strip():
            return self.prior
        return float(1 / (1 + math.exp(-max(-30.0, min(30.0, self.features(text) @ np.array(self.weights))))))


class Savings(dict):
    """Bytes that the toxic dictionary saves, by window."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self.compressors = []
        for content in (ordinary, toxic + ordinary):
            prepared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            prepared.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=prepared, write_content_size=False, write_dict_id=False).compress)

    def __missing__(self, window: bytes) -> int:
        if len(self) >= REMEMBERED_WINDOWS:
            self.clear()
        ordinary, both = (len(f(BETWEEN % window)) for f in self.compressors)
        if len(window) < 64:
            self[window] = ordinary - both
        return ordinary - both


def _dictionary(samples: list[bytes], size: int) -> bytes:
    size = min(size, max(512, sum(map(len, samples)) // 10))
    return zstandard.train_dictionary(size, samples, k=24, d=6).as_bytes()


def _runs(window: bytes) -> list[bytes]:
    return [window[i:i + RUN] for i in range(max(1, len(window) - RUN + 1))]


def toxic_passages(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Words of the toxic texts that hold a character run typical of these texts."""
    counts = [Counter(run for t in texts for run in {r for w in set(windows(t)) for r in _runs(w)})
              for texts in (toxic, ordinary)]
    n, m = len(toxic), len(ordinary)
    typical = {run for run, c in counts[0].items() if c / n - counts[1][run] / m > SIGNIFICANT * math.sqrt(
        (c + counts[1][run] + 1) / (n + m) * (1 / n + 1 / m))}
    return [w for t in toxic for w in windows(t) if not typical.isdisjoint(_runs(w))]


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Newton's method for a small, slightly penalised logistic regression."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)),
                             x.T @ (weight * (y - p)) - penalty * w)
    return w


def fit(toxic: list[bytes], ordinary: list[bytes], share: float, toxic_bytes: int = 8192,
        ordinary_bytes: int = 65536) -> ToxicityModel:
    """Train on two thirds of the texts and calibrate on the others.

    ``share`` is the share of toxic documents among all labelled ones. With fewer than
    ten texts of a label, or no passage typical of toxic ones, every score is ``share``.
    """
    if min(len(toxic), len(ordinary)) < 10:
        return ToxicityModel(prior=share)
    learn = [[t for i, t in enumerate(texts) if i % 3] for texts in (toxic, ordinary)]
    passages = [b" %b " % w for w in toxic_passages(*learn)]
    prose = [b" %b " % w for t in learn[1] for w in windows(t)]
    try:
        model = ToxicityModel(_dictionary(passages, toxic_bytes), _dictionary(prose, ordinary_bytes), prior=share)
    except zstandard.ZstdError:  # too little text to train on
        return ToxicityModel(prior=share)
    check = [t for texts in (toxic, ordinary) for t in texts[::3]]
    n = len(toxic[::3])
    y = np.array([1.0] * n + [0.0] * (len(check) - n))
    # Weighted as the labels occur, since the sample holds as many of each.
    weight = np.where(y == 1, share / n, (1 - share) / (len(check) - n)) * len(check)
    model.weights = _fit_logistic(np.array([model.features(t) for t in check]), y, weight).tolist()
    return model


def train(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic", per_class: int = 1500, longest: int = 32768) -> ToxicityModel:
    """Fit the model on labelled documents.

    The fit is bounded: it takes at most ``per_class`` documents of each label, those
    with the lowest hash of their id, of at most ``longest`` bytes each, so with the
    default values at most 96 MB reach the driver. ``learn_from`` is a condition on the
    rows of ``labels``. Rows without an id, text or label are passed over.
    """
    rows = labels.where(learn_from) if learn_from is not None else labels
    rows = rows.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("_label"))
    texts = docs.where(F.octet_length(text_col).between(1, longest)).select(id_col, F.col(text_col).alias("_text"))
    counts = {r[0]: r[1] for r in rows.groupBy("_label").count().collect()}
    found: list[list[bytes]] = [[], []]
    for label in (0, 1):
        ids = (texts.select(id_col).join(rows.where(F.col("_label") == label), id_col).select(id_col).distinct()
               .orderBy(F.xxhash64(id_col), id_col).limit(per_class))
        chosen = [r[0] for r in ids.collect()]
        some = texts.where(F.col(id_col).isin(chosen)).dropDuplicates([id_col]) if chosen else None
        if some is not None:
            found[label] = [r[1].encode() for r in sorted(some.collect(), key=lambda r: zlib.crc32(str(r[0]).encode()))]
    return fit(found[1], found[0], counts.get(1, 0) / max(1, sum(counts.values())))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score column from 0 to 1; higher means that label 1 is likelier. Null counts as empty."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for part in slices(texts) for t in raw_texts(part)], type=pa.float64())

    return F.arrow_udf(score, "double")(text)
