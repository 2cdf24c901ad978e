"""Operators that prepare a text corpus for training a language model. Nothing else in peerlens depends on them.

- Filtering: ``toxicity``, ``language``, ``secret_scan``.
- Deduplication and version comparison: ``minhash``, ``embedding_duplicates``, ``fingerprints``.
- Tokenization and packing: ``token_counts``, ``bpe``, ``pieces``, ``packing``.
- Data layout: ``sharding``.
- Predefined queries over a directory of tables: ``queries``.

*Documents* are rows with a long ``doc_id`` and a string ``text``. An operator reads only the columns listed in its
docstring, so the input may contain additional columns with any name.
"""
