"""Operators that prepare a text corpus for training language models.

- Text metrics: ``token_counts``, ``language_id``, ``quality``
- Content scanning: ``licenses``, ``secret_scan``, ``decontamination``
- Near-duplicate detection: ``jaccard_join``
- Training set assembly: ``mixing``, ``sharding``
- Web archives: ``arc``, ``warc``

``queries`` runs them over a directory of Parquet tables. The rest of hostlens doesn't depend on this package.
"""
