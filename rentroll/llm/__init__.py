"""Text preprocessing operators for language model training. The rest of the library does not depend on them.

Operators take a DataFrame of *documents* with an integer ``doc_id`` column and a ``text`` column. Unless noted
otherwise, null texts are treated as empty, texts are never truncated, duplicate rows are treated as separate
documents, empty input yields empty output, and an output column overwrites an input column of the same
name.
"""
