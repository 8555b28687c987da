"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with ``doc_id`` (an integer) and ``text``. Unless its docstring
says otherwise, null text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, text is
never truncated, other columns are ignored regardless of their names, and empty input produces an
empty result.
"""

from wardlake.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)
