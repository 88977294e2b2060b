"""Prepare a text corpus for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``; some also need
``lang`` or ``source``. ``billweave.llm.jobs`` connects them to input and output folders. Unless an
operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A document is identified by its ``doc_id`` and text together, so ids may be duplicated or null.
  Null ids sort last. Every row gets a result, including duplicates.
- Other columns are ignored, regardless of name. Functions that return documents preserve them.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so if an executor is lost, only its
running tasks need to be rerun.
"""
