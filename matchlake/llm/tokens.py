"""Token ids of whole texts from a tokenizer file, with each distinct word encoded once a task."""

from __future__ import annotations

import os
import re

import numpy as np

SIMPLE = re.compile(r"([A-Za-zß-öø-ÿÀ-ÖØ-Þ]*)([!-&(-/:-@\[-`{-~]*)")
KEPT_WORDS = 400_000


class Encoder(dict):
    """Encodes texts as the tokenizer does, but looks up words that it has met before.

    It needs a tokenizer that never joins text across spaces or newlines and ignores case, as those that drop
    white space do. Its items are the words met so far with their ids as bytes; they start anew when there are
    ``KEPT_WORDS`` of them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def ids(self, text: str) -> np.ndarray:
        """The ids of a whole text, without special tokens."""
        return np.frombuffer(b"".join([self[word] for word in text.replace("\n", " ").split(" ")]), np.uint32)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        # Letters and the punctuation after them are tokens apart; case doesn't matter.
        if (parts := SIMPLE.fullmatch(word)) and "<|" not in word:
            ids = b"".join([self.piece(part) for part in (parts[1].lower(), parts[2]) if part])
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()
        self[word] = ids
        return ids

    def piece(self, part: str) -> bytes:
        """A run of letters in lower case or of punctuation, which needs no normalising or splitting."""
        if (ids := self.get(part)) is None:
            spelled = part if part.isascii() else self.spell(part)[0][0]
            ids = self[part] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled)])
        return ids


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a file, one for each Python worker."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
