"""A byte-level BPE vocabulary, read once and sent to the tasks that encode."""

import hashlib
import json
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import tiktoken

# How byte-level BPE cuts text into pre-tokens before any merge.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_built: dict[str, "Vocabulary"] = {}


@dataclass
class Vocabulary:
    """``pieces[i]`` is the text of token i in bytes; ``special`` maps the text of
    special tokens to their ids."""
    pieces: list[bytes]
    special: dict[str, int]
    digest: str

    @classmethod
    def from_tokenizer_json(cls, path: str) -> "Vocabulary":
        """Reads a tokenizer file with a byte-level BPE model whose ids follow the order of its merges."""
        with open(path, "rb") as f:
            raw = f.read()
        parsed = json.loads(raw)
        kind = parsed["model"]["type"], parsed["pre_tokenizer"]["type"], parsed["pre_tokenizer"]["add_prefix_space"]
        if kind != ("BPE", "ByteLevel", False) or parsed["normalizer"]:
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        # Bytes that print in Latin-1 stand for themselves in the file, the others for characters from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in set(plain)]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        pieces = [b""] * (1 + max([*parsed["model"]["vocab"].values(), *special.values()]))
        for text, i in parsed["model"]["vocab"].items():
            pieces[i] = bytes(byte[c] for c in text)
        for text, i in special.items():
            pieces[i] = text.encode()
        return cls(pieces, special, hashlib.sha256(raw).hexdigest())

    def ready(self) -> "Vocabulary":
        """This vocabulary as a worker has it already, if it does: building the encoder takes a moment."""
        return _built.setdefault(self.digest, self)

    @cached_property
    def encoder(self) -> tiktoken.Encoding:
        special = set(self.special.values())
        ranks = {piece: i for i, piece in enumerate(self.pieces) if piece and i not in special}
        return tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=self.special)

    @cached_property
    def piece_table(self) -> tuple[np.ndarray, np.ndarray]:
        """All pieces in a row, and where each begins."""
        return (np.frombuffer(b"".join(self.pieces), np.uint8),
                np.append(0, np.cumsum([len(p) for p in self.pieces])))

    def encode(self, text: str) -> np.ndarray:
        return self.encoder.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def __getstate__(self):
        return {"pieces": self.pieces, "special": self.special, "digest": self.digest}


# Between two characters that aren't white space, a single space always begins
# a pre-token. No merge crosses such a place, so text on either side of it can be
# encoded by itself.
CERTAIN_BREAK = re.compile(r"(?<=\S) (?=\S)")
