"""Language of whole texts from the probability of their words, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, computed with
the forward algorithm; no single best cut is chosen. Expectation-maximisation over
the same sums learns the piece probabilities.
"""

from __future__ import annotations

import os
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtone.llm.components import stored
from dialtone.llm.words import chunks, kept_by_worker

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
START = "▁"
#: Few words go on like a piece longer than this, so only these are looked up further.
HEAD = 8
#: Probability of a character that no piece of the vocabulary covers.
UNKNOWN = 1e-7
CACHED_WORDS = 300_000
#: Words whose prefix sums are held at a time.
SUMMED_AT_ONCE = 50_000


def default_vocabulary() -> str:
    """The sentence-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> list[str]:
    """Distinct lower-case pieces of letters, with or without the sign for a word's start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in found if p != START and WORD.fullmatch(p.removeprefix(START)))


def letter_words(text: str | None) -> list[str]:
    """Lower-case letter runs of a text, each with the start sign."""
    return [START + w for w in WORD.findall((text or "").lower())]


class PieceModel:
    """Piece probabilities per language: ``p`` has a row per piece, then one for unknown characters."""

    def __init__(self, languages: Sequence[str], pieces: Sequence[str], p: np.ndarray):
        self.languages, self.ids, self.p = list(languages), {x: i for i, x in enumerate(pieces)}, p
        self.longest, self.heads = max(map(len, pieces), default=1), {x[:HEAD] for x in pieces if len(x) > HEAD}

    def _arcs(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray]]:
        """For words of one length: every (from, to, piece id per word); -1 where there is no such piece."""
        ids, other = self.ids, len(self.ids)
        further = [[i for i, w in enumerate(words) if w[at : at + HEAD] in self.heads] for at in range(len(words[0]) - HEAD)]
        for to in range(1, len(words[0]) + 1):
            for at in range(max(0, to - self.longest), to - HEAD):
                if further[at]:
                    piece = np.full(len(words), -1)
                    piece[further[at]] = [ids.get(words[i][at:to], -1) for i in further[at]]
                    yield at, to, piece
            for at in range(max(0, to - HEAD), to):
                miss = other if at == to - 1 else -1
                yield at, to, np.array([ids.get(w[at:to], miss) for w in words])

    def forward(self, words: list[str], arcs: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Summed probability of every prefix (position, word, language), and the scales it is divided by.

        Positions form blocks as long as the longest piece. A full block is divided by its
        last sum, and what follows builds on that, so words of any length stay in range.
        The arcs used are added to ``arcs``.
        """
        length, shape = len(words[0]), (len(words), self.p.shape[1])
        a, scales, full = np.zeros((length + 1, *shape)), np.ones((self._block(length) + 1, *shape)), 0
        a[0] = 1
        for at, to, piece in self._arcs(words):
            if to - 1 == full + self.longest:
                full = to - 1
                scales[self._block(full)] = a[full]
                a[full - self.longest + 1 : full + 1] /= a[full].copy()
            has = np.flatnonzero(piece >= 0)
            if len(has):
                a[to, has] += a[at, has] * self.p[piece[has]]
                if arcs is not None:
                    arcs.append((at, to, has, piece[has]))
        return a, scales

    def _block(self, position: int) -> int:
        return -(-position // self.longest)

    def log_probabilities(self, words: Sequence[str]) -> np.ndarray:
        """Natural log of each word's probability in every language."""
        out, by_length = np.zeros((len(words), self.p.shape[1])), defaultdict(list)
        for i, w in enumerate(words):
            by_length[len(w)].append(i)
        for same in by_length.values():
            for at in range(0, len(same), SUMMED_AT_ONCE):
                own = same[at : at + SUMMED_AT_ONCE]
                a, scales = self.forward([words[i] for i in own])
                out[own] = np.log(a[-1]) + np.log(scales).sum(0)
        return out

    def expected_pieces(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in words of one length, which occur ``counts`` times."""
        arcs: list = []
        a, scales = self.forward(words, arcs)
        b, used = np.zeros_like(a), np.zeros_like(self.p)
        b[-1] = counts[:, None] / a[-1]
        for at, to, has, piece in reversed(arcs):
            flow = b[to, has] * self.p[piece]
            if self._block(at) < self._block(to):
                flow /= scales[self._block(to), has]
            b[at, has] += flow
            np.add.at(used, piece, flow * a[at, has])
        return used


def learn_languages(labelled: DataFrame, vocabulary: str, per_language: int = 200, rounds: int = 5) -> PieceModel:
    """Fit on at most ``per_language`` different whole texts of each non-NULL ``lang``, picked by a hash of the text.

    Copies count once, so a text that is repeated often leaves room for the others. Only that bounded sample reaches the driver.
    """
    rows = labelled.filter("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("h"))
    texts = stored(rows.select("lang", "h").distinct())
    sizes = texts.groupBy("lang").count()
    spread = F.pmod("h", F.lit(1 << 30)) * F.col("count") < F.lit(float(4 * per_language + 40)) * (1 << 30)
    own = Window.partitionBy("lang").orderBy("h")
    few = texts.join(F.broadcast(sizes), "lang").filter(spread).withColumn("n", F.row_number().over(own)).filter(F.col("n") <= per_language)
    sample = rows.join(F.broadcast(few.select("lang", "h")), ["lang", "h"]).groupBy("lang", "h").agg(F.min("text").alias("text")).toPandas()
    languages, pieces = sorted(set(sample["lang"])), read_pieces(vocabulary)
    learned = []
    for lang in languages:
        counts: dict[int, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        for text in sample["text"][sample["lang"] == lang]:
            for w in letter_words(text):
                counts[len(w)][w] += 1
        p = np.full((len(pieces) + 1, 1), 1 / len(pieces))
        p[-1] = UNKNOWN
        for _ in range(rounds):
            model = PieceModel([lang], pieces, p)
            used = sum((model.expected_pieces(list(c), np.array(list(c.values()), dtype=float)) for c in counts.values()),
                       np.full_like(p, 0.01))
            p = used / used[:-1].sum()
            p[-1] = UNKNOWN
        learned.append(p)
    return PieceModel(languages, pieces, np.hstack(learned) if learned else np.zeros((len(pieces) + 1, 0)))


class TextScorer:
    """Scores texts with a model, computing each distinct word once while it stays cached."""

    def __init__(self, model: PieceModel):
        self.model, self._row, self._scores = model, {}, np.zeros((0, len(model.languages)))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        words = [letter_words(t) for t in texts]
        if len(self._row) > CACHED_WORDS:
            self._row, self._scores = {}, self._scores[:0]
        new = list({w for ws in words for w in ws if w not in self._row})
        if new and self.model.languages:
            self._row.update(zip(new, range(len(self._row), len(self._row) + len(new))))
            self._scores = np.vstack([self._scores, self.model.log_probabilities(new)])
        names, scores = [], []
        for ws in words:
            if not ws or not self.model.languages:
                names.append("und")
                scores.append(0.0)
                continue
            total = self._scores[[self._row[w] for w in ws]].sum(0)
            best = int(total.argmax())
            names.append(self.model.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return names, scores


def identify_languages(docs: DataFrame, model: PieceModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``lang_score``.

    ``lang_score`` is the probability of the predicted language among those
    learned. A text that is NULL or has no letter is ``und`` with score 0, as is
    every text if no language was learned. Only ``text`` is looked at.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)
    run = uuid.uuid4().hex

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = kept_by_worker(run, lambda: TextScorer(broadcast.value))
        for batch in chunks(batches):
            names, scores = scorer.predict(batch.column(batch.schema.get_field_index("text")).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "lang_score"])

    kept = docs.drop("lang_pred", "lang_score")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(predict, f"{kinds}, lang_pred string, lang_score double")
