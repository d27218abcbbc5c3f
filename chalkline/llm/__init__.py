"""Operators that prepare a text corpus for training language models. The rest of the library does not use them.

They take DataFrames of documents with a long ``doc_id`` column and a ``text`` column. ``queries`` applies each
operator, with its production parameters, to a directory of tables.
"""

from chalkline.sources.documents import register_pickle_by_value

register_pickle_by_value(__name__)
