"""Prepare text corpora for training language models: filter, deduplicate, scrub, mix and tokenize.

Unless documented otherwise, operators read the ``doc_id`` and ``text`` columns, treat null text as an empty string,
process each text without truncation, and return empty output for empty input. Words are delimited by ASCII
whitespace. Offsets are zero-based, end-exclusive and measured in code points.
"""
