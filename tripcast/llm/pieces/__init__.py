"""SentencePiece BPE models: normalization with source offsets, merging characters into pieces, and decoding."""
