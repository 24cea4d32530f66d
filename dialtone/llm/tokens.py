"""Token ids of whole texts, with each distinct letter run encoded once per worker process.

The vocabulary cuts a text into runs of letters, digits and signs, and encodes each
by itself. Runs repeat far more than they are new. Texts are cut here in the same
way, and the ids of new runs are made many at a time. Words that hold other
characters than plain ones are left whole to the vocabulary's own rules, which
never look across white space.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from dialtone.llm.words import kept_by_worker

END_ID = 1
#: Runs and words kept by a worker; beyond that it starts anew, which costs time but changes no result.
CACHED_RUNS = 400_000
#: Encodings hold far more than the ids, so only so many new runs are encoded at a time.
ENCODED_AT_ONCE = 10_000
RUNS_PER_ENCODING = 100
#: The runs of only so many texts are listed at a time.
TEXTS_AT_ONCE = 256


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: What the runs below cut exactly as the vocabulary does: no other script, and no special token.
PLAIN = re.compile(r"(?!.*<\|)[\t-\r -~À-ÖØ-öø-ÿ]*", re.DOTALL)
RUNS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^\sa-zß-öø-ÿ0-9]+")


def cut_text(text: bytes) -> list[str]:
    """The runs of a UTF-8 text, with words that are not plain left whole."""
    whole = text.decode()
    if PLAIN.fullmatch(whole):
        return RUNS.findall(whole.lower())
    return [x for w in map(bytes.decode, text.split()) for x in (RUNS.findall(w.lower()) if PLAIN.fullmatch(w) else [w])]


class WordEncoder:
    """Encodes UTF-8 texts into little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_run = Tokenizer(self._tokenizer.model)
        self._by_run.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary, suffix = self._by_run.get_vocab(), self._tokenizer.model.end_of_word_suffix
        self._ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_run[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._known: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        plain, other = [], []
        for x in new:
            (plain if PLAIN.fullmatch(x) else other).append(x)
        for at in range(0, len(plain), ENCODED_AT_ONCE):
            runs = plain[at : at + ENCODED_AT_ONCE]
            lines = [" ".join(runs[k : k + RUNS_PER_ENCODING]) for k in range(0, len(runs), RUNS_PER_ENCODING)]
            ids = np.concatenate([np.array(e.ids, "<u4") for e in self._by_run.encode_batch_fast(lines, add_special_tokens=False)])
            data, ends = ids.tobytes(), ((np.flatnonzero(self._ends_run[ids]) + 1) * 4).tolist()
            self._known.update(zip(runs, [data[a:b] for a, b in zip([0, *ends], ends)], strict=True))
        for at in range(0, len(other), ENCODED_AT_ONCE):
            words = other[at : at + ENCODED_AT_ONCE]
            found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
            self._known.update(zip(words, [np.array(e.ids, "<u4").tobytes() for e in found]))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, without any end or other special id added."""
        out = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            if len(self._known) > CACHED_RUNS:
                self._known.clear()
            cut = [cut_text(t) for t in texts[at : at + TEXTS_AT_ONCE]]
            self._learn(list(set().union(*cut).difference(self._known)))
            out += [b"".join(map(self._known.__getitem__, runs)) for runs in cut]
        return out


def worker_encoder(definition: str) -> WordEncoder:
    """One encoder for the tasks that a worker process runs in a row."""
    return kept_by_worker(definition, lambda: WordEncoder(definition))


def read_definition(path: str) -> str:
    """A tokenizer file's content, to send to tasks: their machines need not have the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
