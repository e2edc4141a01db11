"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- Null text is treated as empty, and empty input yields an empty result with the usual schema.
- Texts are processed whole. A task needs memory for one batch of a few megabytes, or for a small
  multiple of the longest text if that is larger.
- Row-wise operators (toxicity, language, mixing, token files) return every row, including rows
  with a null or duplicate id.
- Operators keyed by document id (deduplication, decontamination, archives, shards) apply
  `corpus.deduplicate_by_key`: rows with a null id are dropped, and rows that share an id are
  deduplicated to one document.
- Extra input columns can have any name. When they are passed through, a column added by the
  operator overwrites an input column of the same name.

Nothing else in the library imports this package.
"""
