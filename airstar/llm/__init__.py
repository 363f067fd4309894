"""Operators that prepare text corpora for training language models. The rest of the library does not depend on them.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Unless documented otherwise, null text is
treated as empty, each input row produces one output row (duplicates included), and empty input produces empty output.
Other columns are never read; when they are passed through, an output column overwrites an input column of the same name.
Texts are processed in size-bounded blocks and never split, so a task's memory usage depends only on its longest text.
"""
