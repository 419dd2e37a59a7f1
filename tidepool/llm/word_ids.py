"""Token ids of whole texts from a table of their distinct words.

When no token holds a space after its first character, a text's ids are those
of its words, in order.  A table keeps the ids of every distinct word, so each is
tokenized once, and a text is encoded by looking up its words and joining their
ids by position.  Texts in which a space doesn't begin a word (runs of spaces, a
space at the end) are tokenized whole.
"""

from __future__ import annotations

import json

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this kind cut a text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordIds(dict):
    """Word to the little-endian bytes of its ids as it stands after a space; None if it can't stand alone.

    Holds up to ``2 * most`` words: when the newer half is full, it becomes the
    older one, from which words still in use move back.
    """

    dtype = "<u4"

    def __init__(self, most: int = 300_000):
        super().__init__()
        self.most, self.older = most, {}

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        if word in self.older:
            ids = self.older[word]
        else:
            ids = None if not word or word[0].isspace() else self.word(word)
        self[word] = ids
        return ids

    def word(self, word: str) -> bytes:
        """Ids of a word after a space."""
        raise NotImplementedError

    def start(self, word: str) -> bytes:
        """Ids of the first word of a text."""
        raise NotImplementedError

    def whole(self, text: str) -> bytes:
        """Ids of any text, without the table."""
        raise NotImplementedError

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty text."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            return self.start(first) + b"".join(map(self.__getitem__, rest))
        except TypeError:
            return self.whole(text)


class BytePieces(WordIds):
    """Byte-level BPE of a ``tokenizers`` JSON file, without special tokens around the text.

    Strings of special tokens inside a text get the special ids.
    """

    dtype = "<u2"

    def __init__(self, path: str):
        super().__init__()
        self.model = Tokenizer.from_file(path)
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        # The file writes printable bytes as themselves and the others as characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        self.pieces = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def word(self, word: str) -> bytes:
        return self.start(" " + word)

    def start(self, word: str) -> bytes:
        return np.array(self.pieces.encode_ordinary(word), self.dtype).tobytes()

    def whole(self, text: str) -> bytes:
        return np.array(self.model.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, text: str | None) -> bytes:
        if text and any(s in text for s in self.special):
            return self.whole(text)
        return super().encode(text)


class MarkedPieces(WordIds):
    """BPE of a SentencePiece model whose pieces hold the space marker at their start only.

    The model marks the first word like the others, so one table serves all.
    """

    def __init__(self, path: str, most: int = 150_000):
        super().__init__(most)
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i).lstrip("▁") for i in range(self.model.get_piece_size()))
        if any("▁" in p for p in pieces):
            raise ValueError("pieces of this model cross spaces, so words can't be encoded on their own")

    def word(self, word: str) -> bytes:
        return self.whole(word)

    def start(self, word: str) -> bytes | None:
        return self[word]

    def whole(self, text: str) -> bytes:
        return np.array(self.model.encode(text), self.dtype).tobytes()
