"""Fast whole-text encoding with the ``tokenizers`` library.

The vocabularies used here never form a token across a space between words,
so a text's ids are the joined ids of its words.  Words repeat far more than
texts do: each worker process encodes a word once and remembers its ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Words remembered per worker process, about 200 bytes each.
REMEMBERED_WORDS = 1_000_000
#: A space that does not simply lead the next word: it ends the text or meets more white space.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")


class WordEncoder:
    """Ids of whole texts, equal to encoding each text in one piece.

    Where a text names a special token, as in ``<|endoftext|>``, the name becomes that
    token's id, or ordinary text if ``names_are_text``.
    """

    def __init__(self, path: str, names_are_text: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = names_are_text
        tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._names = [] if names_are_text else [t.content for t in tokens]
        alone, led = self._ids(["a", " a"])
        self._drops_space = alone == led
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def id_bytes(self, *more: int) -> int:
        """Bytes that hold any id of the vocabulary and ``more``: 2 or 4."""
        return 2 if max([self._tokenizer.get_vocab_size(), *more]) < 1 << 16 else 4

    def _ids(self, words: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _words(self, text: str) -> list[str]:
        """The text cut before the spaces that lead a word; that space is left out.

        The first word of a text has no leading space, so it is marked with
        one line feed and looked up apart from the others.
        """
        if self._drops_space:
            return text.split(" ")
        cut = text.split(" ") if not _LOOSE_SPACE.search(text) else _WORD_START.split(text)
        cut[0] = "\n" + cut[0]
        return cut

    def _spelled(self, word: str) -> str:
        if self._drops_space:
            return word
        return word[1:] if word.startswith("\n") else " " + word

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """One array of unsigned 32-bit ids per text."""
        for text in texts:
            if any(name in text for name in self._names):  # white space beside a name joins up
                yield np.frombuffer(self._ids([text])[0], np.uint32)
                continue
            words = self._words(text)
            new = set(words).difference(self._known)
            if new:
                self._learn(new, words)
            yield np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.uint32)

    def _learn(self, new: set[str], words: list[str]) -> None:
        """Remember the new words of a text.

        When half of the memory is full it becomes the older half, and the half
        before it is forgotten, but for the words that came up again since.
        """
        if len(self._known) + len(new) > REMEMBERED_WORDS // 2:
            self._older, self._known = self._known, {}
            new = set(words)
        self._known.update((w, self._older[w]) for w in new if w in self._older)
        unseen = list(new.difference(self._known))
        self._known.update(zip(unseen, self._ids(list(map(self._spelled, unseen))), strict=True))


@lru_cache(maxsize=2)
def encoder(path: str, names_are_text: bool = False) -> WordEncoder:
    """The worker process's encoder for a vocabulary file."""
    return WordEncoder(path, names_are_text)
