"""Prepare a text corpus for training: filtering, deduplication, redaction and tokenization.

Every operator takes a DataFrame with a ``text`` column and, where it needs to identify rows, an integer
``doc_id``. Unless its docstring states otherwise:

* null text is treated as empty, and nulls in other columns are passed through;
* texts are processed in full, without truncation;
* duplicate rows and rows with duplicate or null ids are processed normally, each with its own result;
* empty input produces an empty result with the usual schema;
* other columns do not affect the result, and any with the same name as an output column are overwritten.
"""
