"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

#: Latin letters, without the one (U+0130) whose lower case has a combining dot.
_LETTERS = "A-Za-zÀ-ÖØ-öø-\u012f\u0131-ɏ"
#: Pieces that the tokenizers below never merge across: both of their split
#: patterns cut before white space, and after letters that white space or plain
#: punctuation follows.
_PIECES = re.compile(rf" ?[{_LETTERS}]+(?![^\s.,;:!?)&*#$%])|\s*\S+|\s+")
#: Python and the tokenizers disagree on whether these are white space.
_UNSURE = re.compile("[\x1c-\x1f\x85]")
#: Characters of neighbouring texts whose new words are looked up together.
_TOGETHER = 200_000
#: Words that came up in two such groups of texts and are kept in memory; a full table loses the
#: half that came last.  A third as many are kept that came up in one group so far.
MOST_WORDS = 300_000
#: New words that are encoded in one go; bounds what the tokenizer holds for them.
_AT_ONCE = 1_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordwiseEncoder:
    """Encodes texts to little-endian 32-bit token ids without special tokens.

    For byte-level and word-end BPE files of the ``tokenizers`` library whose
    split pattern separates words at white space.  The ids equal those of
    encoding the text in one go.  Keeping fewer words saves memory, keeping more saves time.
    """

    def __init__(self, path: str, most_words: int = MOST_WORDS):
        self.most_words = most_words
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Half of all words never come again, so they are kept apart.
        self.known: dict[str, bytes] = {}
        self.once: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        # For one text, and even for a few, this is ten times faster than a batch call.
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_new(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of each piece.  Those of a space and letters go to the tokenizer as
        one text, which costs less than a call's overhead for each."""
        words = [p for p in pieces if p[0] == " " and p[1:].isalpha()]
        line = self.tokenizer.encode("".join(words), add_special_tokens=False)
        ids = np.array(line.ids, "<u4").tobytes()
        ends = [*(4 * np.flatnonzero(np.diff(line.word_ids)) + 4).tolist(), len(ids)] if ids else []
        found = {}
        # Every piece is a word at least, so equal numbers mean one word each.
        if len(ends) == len(words):
            found = dict(zip(words, [ids[a:b] for a, b in zip([0, *ends], ends)]))
            pieces = [p for p in pieces if p not in found]
        found.update((p, self._ids(p)) for p in pieces)
        return found

    def _look_up(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of pieces that are not known yet."""
        once = self.once
        found = {p: once.pop(p) for p in pieces & once.keys()}
        if len(self.known) + len(found) > self.most_words:
            # Common words turn up early, so the first half is worth the most.
            self.known = dict(islice(self.known.items(), self.most_words // 2))
        self.known.update(found)
        new = list(pieces - found.keys())
        if len(once) + len(new) > self.most_words // 3:
            self.once = once = dict(islice(once.items(), len(once) // 2, None))
        for at in range(0, len(new), _AT_ONCE):
            ids = self._encode_new(new[at : at + _AT_ONCE])
            found.update(ids)
            # Very long words would fill the memory and don't come again.
            once.update((p, x) for p, x in ids.items() if len(p) <= 100)
        return found

    def encode(self, text: str | None) -> bytes:
        return self._encode_together([text])[0]

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn.  New words of neighbouring texts go to the tokenizer
        together, which takes less time than text by text."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text or "")
            if size >= _TOGETHER:
                yield from self._encode_together(held)
                held, size = [], 0
        yield from self._encode_together(held)

    def _encode_together(self, texts: list[str | None]) -> list[bytes]:
        known, split, new = self.known.get, [], set()
        for text in texts:
            whole = bool(text and _UNSURE.search(text))
            pieces = [] if whole or not text else _PIECES.findall(text)
            ids = [self._ids(text)] if whole else list(map(known, pieces))
            gaps = [i for i, x in enumerate(ids) if x is None]
            missing = [pieces[i] for i in gaps]
            new.update(missing)
            split.append((ids, gaps, missing))
        found = self._look_up(new) if new else {}
        for ids, gaps, missing in split:
            for i, piece in zip(gaps, missing):
                ids[i] = found[piece]
        return [b"".join(ids) for ids, _, _ in split]


@lru_cache(maxsize=4)
def encoder(path: str, most_words: int = MOST_WORDS) -> WordwiseEncoder:
    """The worker's encoder for a file; Spark reuses workers across tasks."""
    return WordwiseEncoder(path, most_words)
