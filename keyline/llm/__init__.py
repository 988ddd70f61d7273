"""Operators that turn raw documents and web pages into training data for language models.

Each module holds one operator as functions over DataFrames, and one job ``(spark, data_dir)``
that applies it to a whole table of ``data_dir``. Nothing else in the package imports this one.

- ``spot_signatures``  document fingerprints from chains of content words after common words
- ``packing``          packing of token sequences into fixed-length training sequences
- ``html_text``        main text of web pages
- ``toxicity``         toxicity scores
- ``exact_dedup``      groups of documents with equal text
- ``personal_data``    spans of personal data, and their masking
- ``url_filter``       allow and block verdicts for URLs
- ``word_bpe``         byte-pair encoding and decoding with a word-level vocabulary
- ``language``         language identification
- ``sentence_pieces``  SentencePiece encoding and decoding with the source bytes of every piece
- ``target_sampling``  documents drawn to resemble a target corpus
- ``centroids``        clusters of vectors whose dimensions are spread over the cluster
- ``shingle_join``     groups of near-duplicate documents by shared word shingles
"""
