"""Text quality from rules that vote, weighed by how accurate each one proves to be.

Every rule calls a document good, bad, or abstains. Expectation-maximisation
over the counts of vote patterns estimates how often each rule is right on good
and on bad documents. A document is kept when its posterior probability of being
good reaches the threshold, so no single rule can reject it by itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.llm.words import chunks, fingerprint_words, utf8, windows
from dialtone.session import fresh_folder

GOOD, BAD, ABSTAIN = 1, 0, -1
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
#: Bytes that are white space, or that continue a UTF-8 character.
NOT_A_WORD_CHAR = bytes([9, 10, 11, 12, 13, 32, *range(0x80, 0xC0)])
_IS_LETTER = np.zeros(256, np.int64)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]] = 1
TERMINAL = (b".", b"!", b"?", b'"', b"\xe2\x80\xa6", b":")

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " \
    "n_lines long, n_closed_lines long, n_distinct_words long, n_letters long, n_plain_words long"


def _repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a window of ``REPEAT_WINDOW`` words found at least twice."""
    found = windows(codes, REPEAT_WINDOW)
    if len(found) < 2:
        return 0
    order = np.argsort(found, kind="stable")
    same = found[order][1:] == found[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(found), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(codes) + 1, np.int64)
    at = np.flatnonzero(twice)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + REPEAT_WINDOW, -1)
    return int((np.cumsum(edge[:-1]) > 0).sum())


def _measure(text: bytes, codes: np.ndarray) -> tuple[int, ...]:
    lines = [x for x in text.split(b"\n") if x.strip()]
    letters = text.translate(None, NOT_A_WORD_CHAR)
    return (
        len(codes), len(letters), len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), _repeated_words(codes), len(lines),
        sum(x.rstrip().endswith(TERMINAL) for x in lines), len(np.unique(codes)),
        len(letters.translate(None, bytes(range(65)) + b"[\\]^_`{|}~\x7f")),
    )


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in MEASURES.split(", ")]
    for batch in chunks(batches, "_text"):
        column = batch.column(batch.num_columns - 1)
        found = fingerprint_words(column)
        rows = [_measure(v.as_py(), found.of(i)) for i, v in enumerate(column)]
        letters = _IS_LETTER[np.frombuffer(found.data, np.uint8)]
        plain = np.add.reduceat(letters, found.starts) > 0 if len(found.starts) else np.zeros(0, bool)
        plain = np.diff(np.concatenate([[0], np.cumsum(plain)])[found.first])
        made = [pa.array(x, pa.int64()) for x in [*zip(*rows), plain]]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], [*batch.schema.names[:-1], *names])


def measure_texts(docs: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The key columns and counts of each whole text, one row per input row.

    Words, their characters, the symbols ``#*$%&|<>``, repeated lines, words in
    repeated 8-word windows, lines with a word and how many of those end in closing
    punctuation, distinct words, letters, and words with a letter. A NULL text counts as empty.
    """
    rows = docs.select(*keys, utf8(text).alias("_text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_measured, f"{kinds}, {MEASURES}")


def base_failed() -> Column:
    """Under 20 words, or over 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def standard_rules() -> dict[str, Column]:
    """Votes over the measures: each rule is good, bad or, between its two bounds, silent."""
    word_length, symbols = _share("word_chars", "n_words"), _share("n_symbols", "n_words")
    lines, repeats = _share("n_dup_lines", "n_lines"), _share("n_repeat_words", "n_words")
    closed, letters = _share("n_closed_lines", "n_lines"), _share("n_letters", "word_chars")
    variety = F.col("n_distinct_words") / F.greatest(F.sqrt(F.col("n_words")), F.lit(1))
    return {
        "length": _vote(F.col("n_words") >= 50, F.col("n_words") < 20),
        "word_length": _vote(word_length.between(3, 10), ~word_length.between(2, 14)),
        "symbols": _vote(symbols < 0.05, symbols > 0.2),
        "lines": _vote(lines < 0.1, lines > 0.5),
        "repeats": _vote(repeats < 0.1, repeats > 0.3),
        "closed": _vote(closed > 0.6, closed < 0.2),
        "letters": _vote(letters > 0.85, letters < 0.7),
        "plain_words": _vote(_share("n_plain_words", "n_words") > 0.85, _share("n_plain_words", "n_words") < 0.7),
        "variety": _vote(variety > 3, variety < 1.5),
    }


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents and, per rule, P(says good | good) and P(says bad | bad) when it votes."""

    prior: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def posterior(self, votes: Mapping[str, Column]) -> Column:
        """Probability that a document with these votes is good."""
        odds = F.lit(float(np.log(self.prior / (1 - self.prior))))
        for rule, vote in votes.items():
            good, bad = self.on_good[rule], self.on_bad[rule]
            odds = odds + F.when(vote == GOOD, float(np.log(good / (1 - bad)))).when(
                vote == BAD, float(np.log((1 - good) / bad))).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rules(patterns: np.ndarray, counts: np.ndarray, rules: Sequence[str], rounds: int = 200) -> RuleModel:
    """Estimate the rules' accuracies from vote patterns (rows of GOOD, BAD, ABSTAIN) and their counts.

    A bad document is usually bad in one respect only, so the start takes any
    "bad" vote as a sign and a "good" vote as little proof. A rule may miss most
    bad documents, but never says "bad" more often of good ones than of bad ones.
    Without documents the priors are returned.
    """
    says_good, says_bad = patterns == GOOD, patterns == BAD
    votes = says_good | says_bad
    good = 0.98 * 0.2 ** says_bad.sum(1)
    for _ in range(rounds):
        w, v = counts * good, counts * (1 - good)
        prior = (w.sum() + 9) / (counts.sum() + 10)
        on_good = np.clip((w @ says_good + 19) / (w @ votes + 20), 0.5, 0.9995)
        on_bad = np.clip((v @ says_bad + 2) / (v @ votes + 5), 1.001 - on_good, 0.9995)
        odds = np.log(prior / (1 - prior)) + says_good @ np.log(on_good / (1 - on_bad)) \
            + says_bad @ np.log((1 - on_good) / on_bad)
        new = 1 / (1 + np.exp(-odds))
        if len(good) == 0 or np.abs(new - good).max() < 1e-9:
            break
        good = new
    return RuleModel(float(prior), dict(zip(rules, on_good.tolist())), dict(zip(rules, on_bad.tolist())))


def learn_rules(measured: DataFrame, rules: Mapping[str, Column]) -> RuleModel:
    """Fit the rule model on all measured rows.

    Only the counts of vote patterns reach the driver: at most 3 to the power of
    the number of rules, whatever the number of documents.
    """
    names = list(rules)
    found = measured.select(*[v.alias(k) for k, v in rules.items()]).groupBy(*names).count().collect()
    patterns = np.array([[r[k] for k in names] for r in found], dtype=int).reshape(-1, len(names))
    return fit_rules(patterns, np.array([r["count"] for r in found], dtype=float), names)


def judge_quality(docs: DataFrame, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """Measures, ``base_failed``, ``p_good`` and ``kept`` of every document, one row per input row.

    A document is kept if it passes the base rules and its posterior probability
    of being good reaches ``threshold``. Empty and NULL texts fail the base rules.
    The measures are stored in the shared scratch folder, since they are read twice.
    """
    path = fresh_folder(docs.sparkSession, "quality")
    measure_texts(docs, text=text).write.parquet(path)
    measured, rules = docs.sparkSession.read.parquet(path), standard_rules()
    model = learn_rules(measured, rules)
    judged = measured.withColumn("base_failed", base_failed()).withColumn("p_good", model.posterior(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold))
