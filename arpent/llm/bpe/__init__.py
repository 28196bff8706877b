"""Byte-level BPE: pre-tokenization, a lexicon of frequent words, exact merging, and the Spark jobs."""
