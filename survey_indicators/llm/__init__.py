"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and a thin job ``(spark, base_dir) -> DataFrame``
that applies it to whole tables:

* ``token_archive``   - token ids in entropy-coded blocks that decode independently
* ``compression``     - quality rules from Zstandard ratios of documents and chunks
* ``mixing``          - documents drawn so that overlapping sources meet target weights
* ``warc``            - web archives written, read and assembled to one row per capture
* ``decontamination`` - documents that repeat benchmark items, found by edit distance
* ``simhash``         - groups of documents whose fingerprints differ in few bits
* ``fuzzy_lines``     - lines that nearly repeat others, found with built-in functions only
* ``pseudo_likelihood`` - documents scored by a masked, two-sided word model
* ``url_filter``      - URLs judged by host and path rules and a large list
* ``toxicity``        - documents scored by a factorization machine
* ``hard_negatives``  - rows of another label that score almost like an anchor's positives
* ``merkle``          - a root digest of a dataset, with a proof for every row
* ``byte_bpe``        - byte-level BPE by dynamic programming over prefixes, and decoding

Nothing else in the library imports this package.
"""
