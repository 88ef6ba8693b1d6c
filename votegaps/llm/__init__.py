"""Operators that prepare a text corpus for training language models.

They read ``doc_id`` and ``text`` and ignore all other columns, regardless of name. Operators that
return input rows preserve those columns. Empty input produces an empty result with the usual
schema. Documents are always processed whole, so each must fit in a single task's memory.
"""
