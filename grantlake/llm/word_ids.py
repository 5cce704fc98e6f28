"""Token ids of whole texts, found once per distinct word.

The word vocabulary's tokenizer drops white space and never joins characters across
it, so the ids of a text are the ids of its space-separated words in order.  Each
Python worker keeps the ids of words it has met, from one task to the next.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import islice

from grantlake.llm.text_arrays import kept_in_worker

# Words that a worker keeps: about 140 MB.
MAX_CACHED_WORDS = 800_000

# A word of ASCII and Latin-1 letters is in composed form and is one pre-token; so is
# a run of marks after it.  Apostrophes and the marks of special tokens are left out.
_MARKS = b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
_LATIN = re.compile("[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
_LETTERS = [chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)) if c not in (0xD7, 0xF7)]


def default_vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """Maps a word's UTF-8 bytes to its token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        visible = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._visible = str.maketrans({c: visible.pre_tokenize_str(c)[0][0] for c in _LETTERS})
        self._packed = [number.to_bytes(4, "little") for number in range(self._tokenizer.get_vocab_size())]

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self._find(word)
        return ids

    def _find(self, word: bytes) -> bytes:
        letters = word.rstrip(_MARKS)
        # Most new words are plain ASCII.
        if letters.isalpha():
            lower = letters.lower()
        elif _LATIN.fullmatch(shown := letters.decode()):
            lower = shown.lower().encode()
        else:
            return self.encode(word)
        if len(letters) < len(word):
            return self[lower] + self[word[len(letters):]]
        if lower != word:
            return self[lower]
        return b"".join([self._packed[token.id] for token in self._model.tokenize(lower.decode().translate(self._visible))])

    def encode(self, text: bytes) -> bytes:
        """The ids of a text straight from the tokenizer."""
        return array("I", self._tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()

    def words(self, text: bytes) -> list[bytes]:
        """The ids of each space-separated word of a text."""
        if len(self) > MAX_CACHED_WORDS:
            # Frequent words are met early, so the first half of the list is the one worth keeping.
            first = dict(islice(self.items(), MAX_CACHED_WORDS // 2))
            self.clear()
            self.update(first)
        return list(map(self.__getitem__, text.split()))


@kept_in_worker
def worker_words(path: str) -> WordIds:
    """The word list of this Python worker."""
    return WordIds(path)
