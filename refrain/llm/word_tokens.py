"""Token ids of whole texts from a public tokenizer file, one word at a time.

The tokenizer never joins text across white space, so a text's ids are the ids
of its words in a row.  Each Python worker remembers the words it has met; most
words of a corpus are repeats and cost one dictionary lookup.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator

#: Words a worker remembers at about 250 bytes each, twice: those met lately and those
#: met before them.  The second bound is on the characters that it splits at a time.
REMEMBERED_WORDS, SPLIT_AT_ONCE = 150_000, 500_000

#: Longer words are encoded each time instead of being remembered.
LONGEST_REMEMBERED = 64

#: Marks that the tokenizer splits from the letters before them; an apostrophe can start a word part.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

#: Letters below this one are Latin, with a lower-case form of one letter.
LATIN_END = "\u0130"

_encoders: dict[str, "WordEncoder"] = {}


class Remembered(dict[str, bytes]):
    """Ids by word, learned at the first lookup; words not met for long are forgotten."""

    def __init__(self, learn: Callable[[str], bytes]) -> None:
        self._learn = learn
        self._before: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._before.get(word)
        if ids is None:
            ids = self._learn(word)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def known(self, word: str) -> bytes | None:
        """The ids of a word that is remembered; nothing is learned."""
        return self.get(word) or self._before.get(word)

    def forget(self) -> None:
        """Keep to the bound: once it is reached, words not met again before the next time go."""
        if len(self) > REMEMBERED_WORDS:
            self._before = dict(self)
            self.clear()


def default_tokenizer() -> str:
    """The tokenizer file that the token operators use unless told otherwise."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoder(path: str) -> "WordEncoder":
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        # The model spells letters as bytes; plain letters stand for themselves.
        spelling = ByteLevel(add_prefix_space=False, use_regex=False)
        self._spelled = {c: spelling.pre_tokenize_str(chr(c))[0][0] for c in range(0x80, ord(LATIN_END))}
        self._words = Remembered(self._learn)
        self._letters = Remembered(self._learn_letters)
        self._marks = Remembered(self._ids)

    def _ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _learn_letters(self, letters: str) -> bytes:
        spelled = letters if letters.isascii() else letters.translate(self._spelled)
        return array("I", [t.id for t in self._model.tokenize(spelled)]).tobytes()

    def _learn(self, word: str) -> bytes:
        """The ids of a new word.

        A Latin word with marks behind it is its lower-cased letters and then the
        marks, each with ids of its own; the model takes such letters directly.
        Other words go through the whole tokenizer.
        """
        if word.isascii() or max(word) < LATIN_END:
            letters = word.lower().rstrip(MARKS)
            if letters.isalpha():
                if letters == word:  # remembered as a word, so not as letters too
                    return self._letters.known(word) or self._learn_letters(word)
                marks = word[len(letters):]
                ids = self._words.known(letters) or self._letters[letters]
                return ids + self._marks[marks] if marks else ids
        return self._ids(word)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text; none for a null or empty one."""
        return list(self.encoded(texts))

    def encoded(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Like ``encode``, but the ids of few texts are in memory at a time."""
        some, size = [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size > SPLIT_AT_ONCE:
                yield from self._encode(some)
                some, size = [], 0
        yield from self._encode(some)

    def _encode(self, texts: list[str]) -> list[bytes]:
        for known in (self._words, self._letters, self._marks):
            known.forget()
        ids = self._words.__getitem__
        return [b"".join(map(ids, t.replace("\n", " ").replace("\t", " ").split(" "))) for t in texts]
