"""Token ids of whole texts, from a byte-level vocabulary given as a file of ranks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

#: How the vocabulary's texts were cut before their bytes were joined: words, numbers, marks and white space.
PATTERN = r"""'(?:[smdt]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def vocabulary_path(file: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


class TextEncoder:
    """Gives the ids of texts as little-endian unsigned 16-bit values; strings of special tokens are plain text."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        if max(ranks.values()) >= 1 << 16:
            raise ValueError("the vocabulary has more than 65,536 ids")
        self.encoding = Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        """The ids of a text; one call joins them, whatever its length."""
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u2").tobytes()


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> TextEncoder:
    """The encoder that all tasks of one worker use."""
    return TextEncoder(path)
