"""Byte-level BPE encoding and decoding with a compiled lexicon of the corpus's frequent words."""
