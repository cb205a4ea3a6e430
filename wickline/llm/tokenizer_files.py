"""Load the vocabulary of a published byte-level tokenizer."""

import base64
import os
from pathlib import Path

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with a base64 token and its rank (the token ID) on each line.

    Defaults to the multilingual vocabulary in ``TOKENIZER_DIR``. The vocabulary is serialized with the tasks,
    so executors do not need a copy of the file.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS_FILE)
    )
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{file} is no byte-level vocabulary: it lacks single bytes")
    return ranks
