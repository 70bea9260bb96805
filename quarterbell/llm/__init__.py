"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. These rules apply to every operator
unless its docstring says otherwise:

* Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
* Texts are never truncated. Tasks process a few megabytes at a time, or one text if it is larger.
* Every input row gets its own result, even if it is a duplicate or has a null id.
* Other columns are never read, so their names and nulls cannot cause conflicts.
* Empty input produces an empty result with the usual schema.

Intermediate tables are written to shared storage, so losing an executor only affects its running
tasks.
"""
