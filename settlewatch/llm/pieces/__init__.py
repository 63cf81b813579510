"""Subword tokenisation: SentencePiece encoding and decoding, and WordPiece token counts."""
