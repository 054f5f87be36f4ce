"""Helpers for pretrained subword vocabularies. This module does not train tokenizers."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.blocks import to_list_array, segment_offsets

BYTE_BPE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``.

    Only the driver reads the file; its contents are serialized with the tasks.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a BPE rank file, where each line holds a base64 token and its rank (the token ID)."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def split_ids_by_string(
    strings: pa.Array, ids: np.ndarray, token_lengths: np.ndarray
) -> pa.ListArray:
    """Split concatenated byte-level token IDs into one list per string using byte offsets."""
    string_offsets = segment_offsets(pc.binary_length(strings).to_numpy())
    return to_list_array(
        ids,
        np.diff(np.searchsorted(segment_offsets(token_lengths[ids]), string_offsets)),
    )
