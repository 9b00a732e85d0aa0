"""Text corpus preparation for language-model training: scoring, deduplication, scans and mixing.

Documents are rows with an integer `doc_id` and a string `text`. Throughout the package:

- null text is treated as empty, and empty input produces an empty result with the usual schema;
- other columns are ignored or passed through, and output columns overwrite any with the same name;
- row-wise operators return a result for every row, regardless of its id;
- operators that compare documents first apply `frames.deduplicate_documents`, which describes how
  null and duplicate ids are handled.
"""
