"""Prepare a text corpus for training language models.

Filtering       ``quality_classifier``, ``quality_rules``, ``licenses``
Scoring         ``backoff``, ``kneser_ney``
Deduplication   ``simhash``, ``substrings``, ``decontamination``
Tokenization    ``token_counts``, ``packing``, ``token_files``
Jobs            ``jobs`` applies each operator to a directory of tables.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns and handles edge cases the same way:

- Null text is treated as an empty string. Texts are processed in full, regardless of length.
- Rows with a null ``doc_id`` are dropped, since results could not reference them.
- Extra columns are ignored or passed through, regardless of their names.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles duplicate rows and ties.
"""
