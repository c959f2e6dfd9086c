"""Corpus preprocessing for LLM training: filtering, deduplication, scanning, scoring, tokenization and packing.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns and processes texts without truncation.
Unless its docstring says otherwise:

- null text is treated as empty, and a null ``doc_id`` is passed through like any other id;
- each input row produces its own result, so duplicate rows produce duplicate results;
- extra columns are ignored, regardless of their names;
- empty input produces an empty result with the usual schema.
"""
