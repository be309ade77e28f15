"""Production settings shared by the standalone queries and the corpus pipeline."""

from __future__ import annotations

import os

# Spans of at least this many words are removed if they also appear in an earlier document.
MIN_REPEAT_WORDS = 13

# SimHash shingle size in words, and the maximum Hamming distance between near duplicates.
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

# Minimum scores (inclusive) for classifying a document as toxic or as good quality.
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

# Weights are assigned cyclically to sources in name order. The volume is a multiple of corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_COPIES = 2

# Training sequence length in tokens, and the id of the end-of-document token.
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0


def get_tokenizer_path() -> str:
    """Return the tokenizer file path under `TOKENIZER_DIR`. This tokenizer discards whitespace."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
