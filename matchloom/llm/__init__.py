"""Operators that prepare a text corpus for training a language model.

They take DataFrames with the columns defined in ``tables.SCHEMAS`` and read only the columns they need, so
extra columns may have any name. Null text is treated as empty, and empty input produces an empty result.

Row-wise operators (``url_filter``, ``extraction``, ``tokenization``) return one row per input row, regardless
of its id. Operators that compare rows are keyed on id: they exclude rows with a null id from their results,
and count duplicate rows once.
"""
