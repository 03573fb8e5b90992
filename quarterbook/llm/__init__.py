"""Operators that turn a corpus of documents into training data for language models.

``personal_data``       PII span detection using weak supervision
``quality_rules``       quality labeling rules, with votes weighted by estimated accuracy
``class_model``         perplexity scoring with a class-based bigram language model
``byte_bpe``            byte-level BPE encoding and decoding
``suffix_dedup``        substring deduplication, removing passages that occur earlier in the corpus
``licenses``            license notice detection using a set-similarity join against templates
``quality_classifier``  a calibrated neural classifier over pooled random-indexing vectors
``simhash``             near-duplicate clustering
``mixing``              source mixing according to target weights
``exact_dedup``         exact-duplicate grouping

All take a DataFrame of documents with ``doc_id`` and ``text``, and share these conventions:

* A null text is treated as an empty string, and empty input gives an empty result with the usual schema.
* Texts are never truncated. Tasks process a bounded number of bytes at a time, or a single text if it is longer.
* IDs may be null or duplicated. Where documents are ordered, null IDs sort last, and ties on ID are
  broken by text hash.
* Extra columns never affect a result, whatever their names. Where an operator passes them through, an output column
  overwrites an input column of the same name.
* Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor reruns only its own tasks.
  Tables that a result depends on are retained until the enclosing ``staging`` block or the application ends.
"""
